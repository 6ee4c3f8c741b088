"""A brute-force, one-command-at-a-time model of the till, used to check the
set-wise Spark jobs. Plain Python over dicts; deliberately simple and slow."""

from __future__ import annotations

import copy
import re
from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")
METHODS = {"cash", "credit_card", "meal_card", "veresiye", "discount"}
STATES = {"empty", "occupied", "bill_requested"}
# Unicode White_Space: controls, NEL, and the space separators.
WS = ("\t\n\x0b\x0c\r\x85 \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")


def clean_note(s):
    if s is None:
        return None
    t = s.strip(WS)
    return t or None


def parse_discount(s):
    if s is None:
        return Decimal("0.00")
    s = s.replace(",", ".", 1)
    m = re.match(r"^[" + re.escape(WS) + r"]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))", s)
    if not m:
        return Decimal("0.00")
    return Decimal(m.group(1)).quantize(CENT, rounding=ROUND_HALF_UP)


def money(d):
    return f"{Decimal(d).quantize(CENT):f}"


def truncate(s):
    return s if len(s) <= 250 else s[:247] + "..."


class Till:
    def __init__(self, snap: dict):
        s = copy.deepcopy(snap)
        self.tables = {r["id"]: r for r in s["dining_tables"]}
        self.users = {r["id"]: r for r in s["users"]}
        self.products = {r["id"]: r for r in s["products"]}
        self.customers = {r["id"]: r for r in s["customers"]}
        self.orders = {r["id"]: r for r in s["pos_orders"]}
        self.items = {r["id"]: r for r in s["order_items"]}
        self.payments = list(s["payments"])
        self.logs = list(s["item_logs"])
        self.ledger = list(s["customer_transactions"])
        self.order_base = max(self.orders, default=0)
        self.line_base = max(self.items, default=0)
        self.rejects: dict[int, str] = {}
        self.out: list[dict] = []
        self.stride = 1

    # helpers
    def lines_of(self, oid):
        return sorted((i for i in self.items.values() if i["order_id"] == oid),
                      key=lambda r: r["id"])

    def total_of(self, oid):
        return sum((Decimal(i["quantity"]) * i["price_at_time"] for i in self.lines_of(oid)),
                   Decimal(0)).quantize(CENT)

    def paid_of(self, oid):
        seen, tot = set(), Decimal(0)
        for p in self.payments:
            if p["order_id"] == oid and p["id"] not in seen:
                seen.add(p["id"])
                tot += p["amount"]
        return tot

    def log(self, c, oid, item_id, pid, name, qty, price, note, action):
        self.logs.append({"seq": c["seq"], "order_id": oid, "order_item_id": item_id,
                          "table_id": self.orders[oid]["table_id"], "user_id": c["user_id"],
                          "product_id": pid, "product_name": name, "quantity": qty,
                          "price_at_time": price, "note": note, "action": action,
                          "logged_at": c["ts"]})

    # commands
    def open(self, c):
        t = c["table_id"]
        if t is None or t not in self.tables:
            self.rejects[c["seq"]] = "table"
            return
        oid = self.order_base + 1 + c["seq"]
        self.orders[oid] = {"id": oid, "table_id": t, "user_id": c["user_id"],
                            "customer_id": None, "total_price": Decimal("0.00"),
                            "discount": Decimal("0.00"), "paid_amount": Decimal("0.00"),
                            "status": "open", "created_at": c["ts"], "closed_at": None}
        self.tables[t]["status"] = "occupied"
        self.out.append({"seq": c["seq"], "order_id": oid, "table_id": t,
                         "user_id": c["user_id"], "created_at": c["ts"]})

    def add(self, c):
        oid, pid, q = c["order_id"], c["product_id"], c["quantity"]
        if oid is None or oid not in self.orders:
            self.rejects[c["seq"]] = "order"
            return
        if pid is None or pid not in self.products:
            self.rejects[c["seq"]] = "product"
            return
        if q is None:
            self.rejects[c["seq"]] = "quantity"
            return
        note = clean_note(c["note"])
        p = self.products[pid]
        target = None
        if note is None:
            same = [i["id"] for i in self.lines_of(oid)
                    if i["note"] is None and i["product_id"] == pid]
            target = min(same) if same else None
        if target is not None:
            self.items[target]["quantity"] += q
            self.items[target]["added_by"] = c["user_id"]
        else:
            target = self.line_base + 1 + c["seq"] * self.stride
            self.items[target] = {"id": target, "order_id": oid, "product_id": pid,
                                  "quantity": q, "paid_quantity": 0, "price_at_time": p["price"],
                                  "note": note, "added_by": c["user_id"], "created_at": c["ts"]}
        self.orders[oid]["total_price"] = self.total_of(oid)
        self.log(c, oid, target, pid, p["product_name"], q, p["price"], note, "add")

    def cancel(self, c):
        oid, iid, q = c["order_id"], c["item_id"], c["quantity"]
        line = self.items.get(iid) if iid is not None else None
        if oid is None or line is None or line["order_id"] != oid:
            self.rejects[c["seq"]] = "line"
            return
        if line["product_id"] not in self.products:
            self.rejects[c["seq"]] = "product"
            return
        amount = q if q is not None and q > 0 else line["quantity"]
        if amount >= line["quantity"]:
            del self.items[iid]
        else:
            line["quantity"] -= amount
        self.orders[oid]["total_price"] = self.total_of(oid)
        self.log(c, oid, None, line["product_id"], self.products[line["product_id"]]["product_name"],
                 amount, line["price_at_time"], line["note"], "cancel")

    def discount(self, c):
        oid = c["order_id"]
        if oid is None or oid not in self.orders:
            self.rejects[c["seq"]] = "order"
            return
        v = parse_discount(c["discount"])
        self.orders[oid]["discount"] = v
        self.log(c, oid, None, 0, "İSKONTO", 1, -v,
                 f"Adisyon #{oid} için ₺{money(v)} iskonto uygulandı", "discount")
        self.out.append({"order_id": oid})

    def pay(self, c):
        oid, amount = c["order_id"], c["amount"]
        method = c["payment_method"].lower() if c["payment_method"] is not None else None
        cid = c["customer_id"]
        reason = None
        if amount is not None and amount <= 0:
            reason = "amount"
        elif method not in METHODS:
            reason = "method"
        elif oid is None or oid not in self.orders:
            reason = "order"
        elif cid is not None and cid not in self.customers:
            reason = "customer"
        elif method == "veresiye" and cid is None:
            reason = "customer"
        o = self.orders.get(oid)
        if reason is None and amount is None:
            rest = o["total_price"] - o["discount"] - self.paid_of(oid)
            if rest > 0:
                amount = rest
            else:
                reason = "amount"
        if reason:
            self.rejects[c["seq"]] = reason
            return
        self.payments.append({"id": 10 ** 9 + c["seq"], "order_id": oid, "amount": amount,
                              "payment_method": method, "customer_id": cid,
                              "created_at": c["ts"]})
        items = c["items"] or []
        if method == "veresiye":
            if items:
                parts = []
                for e in items:
                    line = self.items.get(e["id"]) if e["id"] is not None else None
                    if line is None or line["product_id"] not in self.products:
                        continue
                    n = e["paid_qty"] if e["paid_qty"] is not None else 0
                    parts.append(f"{self.products[line['product_id']]['product_name']} (x{n})")
            else:
                parts = [f"{self.products[i['product_id']]['product_name']} "
                         f"(x{i['quantity'] - i['paid_quantity']})"
                         for i in self.lines_of(oid)
                         if i["quantity"] - i["paid_quantity"] > 0
                         and i["product_id"] in self.products]
            text = f"Adisyon #{oid}" + (": " + ", ".join(parts) if parts else "")
            self.ledger.append({"seq": c["seq"], "customer_id": cid, "type": "debt",
                                "amount": amount, "description": truncate(text),
                                "created_at": c["ts"]})
            self.customers[cid]["balance"] += amount
        for e in items:
            if e["id"] is not None and e["id"] in self.items:
                self.items[e["id"]]["paid_quantity"] += e["paid_qty"] or 0
        paid = self.paid_of(oid)
        remaining = o["total_price"] - o["discount"] - paid
        closed = remaining <= CENT
        if closed:
            o["status"] = "credit" if method == "veresiye" else "paid"
            o["closed_at"] = c["ts"]
            self.tables[o["table_id"]]["status"] = "empty"
        o["paid_amount"] = paid
        self.out.append({"seq": c["seq"], "order_id": oid, "amount": amount, "total_paid": paid,
                         "remaining": Decimal(0) if closed else remaining, "closed": closed})

    def collect(self, c):
        cid, amount = c["customer_id"], c["amount"]
        if amount is None or amount <= 0:
            self.rejects[c["seq"]] = "amount"
            return
        if cid is None or cid not in self.customers:
            self.rejects[c["seq"]] = "customer"
            return
        self.customers[cid]["balance"] -= amount
        self.ledger.append({"seq": c["seq"], "customer_id": cid, "type": "payment",
                            "amount": amount, "description": "Tahsilat Alındı (Nakit/Kart)",
                            "created_at": c["ts"]})

    def cancel_empty(self, c):
        oid = c["order_id"]
        if oid is None or oid not in self.orders:
            return
        if self.lines_of(oid) or any(p["order_id"] == oid for p in self.payments):
            self.rejects[c["seq"]] = "not empty"
            return
        o = self.orders.pop(oid)
        n = len({l_["id"] for l_ in self.logs if l_["order_id"] == oid})
        self.logs = [l_ for l_ in self.logs if l_["order_id"] != oid]
        self.tables[o["table_id"]]["status"] = "empty"
        self.out.append({"order_id": oid, "table_id": o["table_id"], "log_rows_deleted": n})

    def move_order(self, c):
        oid, t = c["order_id"], c["target_table_id"]
        if oid is None or oid not in self.orders:
            self.rejects[c["seq"]] = "order"
            return
        if t is None or t not in self.tables:
            self.rejects[c["seq"]] = "target"
            return
        if self.tables[t]["status"] != "empty":
            self.rejects[c["seq"]] = "target not empty"
            return
        src = self.orders[oid]["table_id"]
        self.orders[oid]["table_id"] = t
        self.tables[t]["status"] = "occupied"
        self.tables[src]["status"] = "empty"
        self.out.append({"seq": c["seq"], "order_id": oid, "from_table_id": src,
                         "to_table_id": t})

    def move_items(self, c):
        oid, t = c["order_id"], c["target_table_id"]
        o = self.orders.get(oid) if oid is not None else None
        if o is None:
            self.rejects[c["seq"]] = "source"
            return
        if t is None or t not in self.tables or t == o["table_id"]:
            self.rejects[c["seq"]] = "target"
            return
        if o["status"] != "open":
            self.rejects[c["seq"]] = "source not open"
            return
        asked: dict[int, list] = {}
        for pos, e in enumerate(c["items"] or []):
            if e["id"] is None:
                continue
            a = asked.setdefault(e["id"], [0, pos])
            a[0] += e["paid_qty"] or 0
        mine = {i["id"]: i for i in self.lines_of(oid)}
        asked = {k: v for k, v in asked.items() if k in mine}
        if any(v[0] > mine[k]["quantity"] for k, v in asked.items()):
            self.rejects[c["seq"]] = "quantity"
            return
        open_here = [x["id"] for x in self.orders.values()
                     if x["table_id"] == t and x["status"] == "open"]
        if open_here:
            tgt = max(open_here)
        else:
            tgt = self.order_base + 1 + c["seq"]
            self.orders[tgt] = {"id": tgt, "table_id": t, "user_id": c["user_id"],
                                "customer_id": None, "total_price": Decimal("0.00"),
                                "discount": Decimal("0.00"), "paid_amount": Decimal("0.00"),
                                "status": "open", "created_at": c["ts"], "closed_at": None}
            self.tables[t]["status"] = "occupied"
        units, value = 0, Decimal(0)
        for lid, (q, pos) in sorted(asked.items(), key=lambda kv: kv[1][1]):
            if q == 0:
                continue
            src = mine[lid]
            same = [i["id"] for i in self.lines_of(tgt)
                    if i["product_id"] == src["product_id"]
                    and i["price_at_time"] == src["price_at_time"]]
            if same:
                self.items[min(same)]["quantity"] += q
            else:
                nid = self.line_base + 1 + c["seq"] * self.stride + pos
                self.items[nid] = {"id": nid, "order_id": tgt, "product_id": src["product_id"],
                                   "quantity": q, "paid_quantity": 0,
                                   "price_at_time": src["price_at_time"], "note": None,
                                   "added_by": None, "created_at": c["ts"]}
            src["quantity"] -= q
            if src["quantity"] == 0:
                del self.items[lid]
            units += q
            value += q * src["price_at_time"]
        self.orders[tgt]["total_price"] += value
        o["total_price"] -= value
        if sum(i["quantity"] for i in self.lines_of(oid)) <= 0:
            o["status"], o["closed_at"] = "paid", c["ts"]
            self.tables[o["table_id"]]["status"] = "empty"
        self.out.append({"seq": c["seq"], "source_order_id": oid, "target_order_id": tgt,
                         "units_moved": units, "value_moved": value})

    def table_status(self, c):
        t, status = c["table_id"], (c["status"] or "").lower()
        if t is None or t not in self.tables:
            self.rejects[c["seq"]] = "table"
        elif status not in STATES:
            self.rejects[c["seq"]] = "status"
        else:
            self.tables[t]["status"] = status

    def edit_product(self, c):
        p = self.products.get(c["product_id"])
        if p is None:
            self.rejects[c["seq"]] = "product"
        elif not c["product_name"]:
            self.rejects[c["seq"]] = "name"
        elif not c["price"]:
            self.rejects[c["seq"]] = "price"
        else:
            p.update(product_name=c["product_name"], price=c["price"])

    def run(self, cmds, kinds, watch=None):
        """Apply the commands; ``watch`` is called after each."""
        uniq = {c["seq"]: c for c in cmds}
        todo = [uniq[s] for s in sorted(uniq) if uniq[s]["command"] in kinds]
        self.stride = 1 + max((len(c["items"] or []) for c in todo
                               if c["command"] == "move_items"), default=0)
        for c in todo:
            getattr(self, c["command"])(c)
            if watch:
                watch(c)
        return self
