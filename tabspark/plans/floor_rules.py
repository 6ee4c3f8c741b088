"""The till's rules for one part of the floor: tables, their tabs with lines, and the commands that touch them, one
after the other. Rows are dicts named like the snapshot's columns."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

CENT = Decimal("0.01")
ON_ACCOUNT = "veresiye"
# Why a command fails if its tab is gone; the others then do nothing.
NO_TAB = {"add": "order", "cancel": "line", "pay": "order", "move_order": "order", "move_items": "source"}
TAB_RULES = (*NO_TAB, "discount", "cancel_empty")
TABLE_RULES = ("open", "table_status")


class Floor:
    """``tables`` maps ids to states. A tab also has ``paid`` and ``payments``, the sum and number of its payments; a
    line has ``known``, whether its product is still on the menu. New tabs and lines are numbered after ``last_tab``
    and ``last_line`` by seq; up to ``stride`` lines can come of one command."""

    def __init__(self, tables: dict, tabs: list[dict], lines: list[dict], last_tab: int, last_line: int, stride: int):
        self.tables, self.tabs, self.lines = tables, {}, {}
        self.last_tab, self.last_line, self.stride = last_tab, last_line, stride
        self.at_table = defaultdict(set)
        for tab in tabs:
            self._seat(tab)
        for line in sorted(lines, key=lambda r: r["id"]):
            self._put(line)

    def _seat(self, tab: dict) -> None:
        """Keep a tab, with its lines by product, their units and their value at hand."""
        tab |= {"products": defaultdict(list), "units": 0, "value": Decimal(0)}
        self.tabs[tab["id"]] = tab
        self.at_table[tab["table_id"]].add(tab["id"])

    def _put(self, line: dict) -> None:
        tab, units = self.tabs[line["order_id"]], line["quantity"]
        self.lines[line["id"]] = line | {"quantity": 0}
        tab["products"][line["product_id"]].append(line["id"])
        self._change(self.lines[line["id"]], units)

    def _change(self, line: dict, units: int) -> None:
        tab = self.tabs[line["order_id"]]
        line["quantity"] += units
        tab["units"] += units
        tab["value"] += units * line["price_at_time"]

    def _remove(self, line: dict) -> None:
        self._change(line, -line["quantity"])
        self.tabs[line["order_id"]]["products"][line["product_id"]].remove(line["id"])
        del self.lines[line["id"]]

    def _same(self, tab: dict, product: int, fits) -> dict | None:
        """The tab's line of a product with the lowest id for which ``fits`` holds."""
        return min((r for i in tab["products"][product] if fits(r := self.lines[i])),
                   key=lambda r: r["id"], default=None)

    def _state(self, table: int | None, state: str) -> None:
        if table in self.tables:
            self.tables[table] = state

    def apply(self, c: dict) -> dict:
        """What a command does: ``reason`` if it is rejected, else what to log, record and post; and the tab it names or
        opens, as it is afterwards. ``c["reason"]`` is set if the command fails whatever the floor looks like."""
        tab, rule = self.tabs.get(c["order_id"]), c["command"]
        if c["reason"] or (tab is None and rule in NO_TAB):
            done = {"reason": c["reason"] or NO_TAB[rule]}
        elif rule in TABLE_RULES or (tab and rule in TAB_RULES):
            done = getattr(self, f"_{rule}")(c, tab)
        else:
            done = {}
        after = self.tabs.get(done.pop("opened", c["order_id"]), {})
        return {"seq": c["seq"], **done, "order_id": after.get("id"), **{
            k: after.get(k) for k in ("total_price", "discount", "paid_amount", "status")}}

    def _open(self, c: dict, _) -> dict:
        new = self.last_tab + 1 + c["seq"]
        self._seat({"id": new, "table_id": c["table_id"], "user_id": c["user_id"], "customer_id": None,
                    "total_price": Decimal(0), "discount": Decimal(0), "paid_amount": Decimal(0), "status": "open",
                    "created_at": c["ts"], "closed_at": None, "paid": Decimal(0), "payments": 0})
        self._state(c["table_id"], "occupied")
        return {"opened": new}

    def _line(self, c: dict, tab: dict, place: int, **more) -> dict:
        line = {"id": self.last_line + 1 + c["seq"] * self.stride + place, "order_id": tab["id"], "paid_quantity": 0,
                "created_at": c["ts"], "known": True, **more}
        self._put(line)
        return line

    def _add(self, c: dict, tab: dict) -> dict:
        line = None if c["note"] else self._same(tab, c["product_id"], lambda r: r["note"] is None)
        if line:
            self._change(line, c["quantity"])
            line["added_by"] = c["user_id"]
        else:
            line = self._line(c, tab, 0, product_id=c["product_id"], quantity=c["quantity"], note=c["note"],
                              price_at_time=c["price"], added_by=c["user_id"])
        tab["total_price"] = tab["value"]
        return {"log": {"order_item_id": line["id"], "table_id": tab["table_id"], "product_id": c["product_id"],
                        "quantity": c["quantity"], "price_at_time": c["price"], "note": c["note"]}}

    def _cancel(self, c: dict, tab: dict) -> dict:
        line = self.lines.get(c["item_id"])
        if line is None or line["order_id"] != tab["id"]:
            return {"reason": "line"}
        if not line["known"]:
            return {"reason": "product"}
        units = c["quantity"] if (c["quantity"] or 0) > 0 else line["quantity"]
        if units >= line["quantity"]:
            self._remove(line)
        else:
            self._change(line, -units)
        tab["total_price"] = tab["value"]
        return {"log": {"table_id": tab["table_id"], "product_id": line["product_id"], "quantity": units,
                        "price_at_time": line["price_at_time"], "note": line["note"]}}

    def _discount(self, c: dict, tab: dict) -> dict:
        tab["discount"] = c["value"]
        return {"log": {"table_id": tab["table_id"], "product_id": 0, "quantity": 1, "price_at_time": -c["value"]}}

    def _pay(self, c: dict, tab: dict) -> dict:
        due = tab["total_price"] - tab["discount"] - tab["paid"]
        amount = due if c["amount"] is None else c["amount"]
        if amount <= 0:
            return {"reason": "amount"}
        listed = [(self.lines.get(e["id"]), e["paid_qty"] or 0) for e in c["items"] or []]
        bought = listed if listed else sorted(
            ((r, r["quantity"] - r["paid_quantity"]) for ids in tab["products"].values() for r in map(
                self.lines.get, ids) if r["quantity"] > r["paid_quantity"]), key=lambda b: b[0]["id"])
        done = {"amount": amount}
        if c["method"] == ON_ACCOUNT:
            done["bought"] = [{"product_id": r["product_id"], "n": n} for r, n in bought if r and r["known"]]
        for line, units in listed:
            if line:
                line["paid_quantity"] += units
        tab["paid"] += amount
        tab["payments"] += 1
        tab["paid_amount"] = tab["paid"]
        if due - amount <= CENT:
            self._close(c, tab, "credit" if c["method"] == ON_ACCOUNT else "paid")
        return done

    def _close(self, c: dict, tab: dict, status: str) -> None:
        tab["status"], tab["closed_at"] = status, c["ts"]
        self._state(tab["table_id"], "empty")

    def _cancel_empty(self, c: dict, tab: dict) -> dict:
        if tab["payments"] or any(tab["products"].values()):
            return {"reason": "not empty"}
        del self.tabs[tab["id"]]
        self.at_table[tab["table_id"]].discard(tab["id"])
        self._state(tab["table_id"], "empty")
        return {}

    def _move_order(self, c: dict, tab: dict) -> dict:
        before, target = tab["table_id"], c["target"]
        if self.tables[target] != "empty":
            return {"reason": "target not empty"}
        self.at_table[before].discard(tab["id"])
        self.at_table[target].add(tab["id"])
        tab["table_id"] = target
        self._state(target, "occupied")
        self._state(before, "empty")
        return {}

    def _move_items(self, c: dict, tab: dict) -> dict:
        if c["target"] == tab["table_id"]:
            return {"reason": "target"}
        if tab["status"] != "open":
            return {"reason": "source not open"}
        asked: dict[int, list[int]] = {}
        for place, e in enumerate(c["items"] or []):
            if e["id"] in self.lines and self.lines[e["id"]]["order_id"] == tab["id"]:
                asked.setdefault(e["id"], [0, place])[0] += e["paid_qty"] or 0
        if any(units > self.lines[i]["quantity"] for i, (units, _) in asked.items()):
            return {"reason": "quantity"}
        waiting = [i for i in self.at_table[c["target"]] if self.tabs[i]["status"] == "open"]
        other = self.tabs[max(waiting) if waiting else self._open(c | {"table_id": c["target"]}, None)["opened"]]
        for i, (units, place) in asked.items():
            line = self.lines[i]
            if not units:
                continue
            price = line["price_at_time"]
            into = self._same(other, line["product_id"], lambda r: r["price_at_time"] == price)
            if into:
                self._change(into, units)
            else:
                self._line(c, other, place, product_id=line["product_id"], quantity=units, note=None,
                           price_at_time=price, added_by=None, known=line["known"])
            self._change(line, -units)
            tab["total_price"] -= units * price
            other["total_price"] += units * price
            if not line["quantity"]:
                self._remove(line)
        if tab["units"] <= 0:
            self._close(c, tab, "paid")
        return {}

    def _table_status(self, c: dict, _) -> dict:
        self._state(c["table_id"], c["status"])
        return {}
