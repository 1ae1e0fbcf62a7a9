"""Reference implementation of the lending desk that processes requests sequentially using Python dicts."""

from collections import Counter, defaultdict
from itertools import groupby

from duecard import Policy

MUTABLE_TABLES = ("copies", "loans", "loan_returns", "fines", "reservations")
RESPONSE_COLUMNS = (
    "seq",
    "outcome",
    "new_loan_id",
    "new_reservation_id",
    "new_return_id",
    "new_fine_id",
    "fine_amount",
)


class SerialDesk:
    def __init__(self, tables, policy=Policy()):
        self.policy = policy
        self.rows = {
            name: {next(iter(row.values())): dict(row) for row in rows}
            for name, rows in tables.items()
        }
        self.last_id = {
            name: max(self.rows[name], default=0) for name in MUTABLE_TABLES
        }
        self.stored_loans, self.stored_fines = set(self.rows["loans"]), set(
            self.rows["fines"]
        )
        self.returned = {row["loan_id"] for row in tables["loan_returns"]}
        self.held = Counter(
            row["member_id"]
            for row in tables["loans"]
            if row["loan_id"] not in self.returned
        )
        self.fines_of = defaultdict(list)
        for fine in self.rows["fines"].values():
            loan_id = (
                self.rows["loan_returns"].get(fine["return_id"], {}).get("loan_id")
            )
            if loan_id in self.stored_loans:
                self.fines_of[self.rows["loans"][loan_id]["member_id"]].append(fine)

    def table(self, name):
        return list(self.rows[name].values())

    def serve_log(self):
        """Process the deduplicated requests in seq order and return their responses."""
        return [
            self.serve(request)
            for _, request in sorted(self.rows["desk_requests"].items())
        ]

    def close_days(self):
        """Process all requests ordered by day, then seq, and return the daily ledger."""
        requests = sorted(
            self.table("desk_requests"),
            key=lambda row: (row["requested_at"].date(), row["seq"]),
        )
        ledger = []
        for day, daily_requests in groupby(
            requests, lambda row: row["requested_at"].date()
        ):
            counts = Counter(
                row["kind"] if self.serve(row)["outcome"] == "accepted" else "rejected"
                for row in daily_requests
            )
            ledger.append(
                {
                    "business_day": day,
                    "loans_opened": counts["loan"],
                    "reservations_made": counts["reservation"],
                    "returns_taken": counts["return"],
                    "rejected": counts["rejected"],
                    "open_loans": self.held.total(),
                    "copies_on_loan": sum(
                        row["status"] == "Prestado" for row in self.table("copies")
                    ),
                    "unpaid_amount": sum(
                        row["amount"]
                        for row in self.table("fines")
                        if row["paid"] is False
                    ),
                }
            )
        return ledger

    def serve(self, request):
        response = dict.fromkeys(RESPONSE_COLUMNS) | {"seq": request["seq"]}
        handlers = {
            "loan": self._lend,
            "reservation": self._reserve,
            "return": self._take_back,
            "payment": self._pay,
        }
        handler = handlers.get(request["kind"])
        response["outcome"] = (
            (handler(request, response) or "accepted") if handler else "unknown_kind"
        )
        return response

    def _insert(self, table, key, **values):
        self.last_id[table] += 1
        self.rows[table][self.last_id[table]] = {key: self.last_id[table], **values}
        return self.last_id[table]

    def _lend(self, request, response):
        values = {
            name: request[name]
            for name in ("due_date", "member_id", "copy_id", "employee_id")
        }
        values["loan_date"] = request["request_date"]
        copy = self.rows["copies"].get(request["copy_id"])
        member_id = request["member_id"]
        if copy and copy["status"] != "Disponible":
            return "copy_unavailable"
        if self.held[member_id] >= self.policy.max_open_loans:
            return "loan_limit"
        if any(fine["paid"] is False for fine in self.fines_of[member_id]):
            return "unpaid_fines"
        if None in values.values():
            return "null_value"
        if values["due_date"] < values["loan_date"]:
            return "invalid_dates"
        if (
            not copy
            or member_id not in self.rows["members"]
            or request["employee_id"] not in self.rows["employees"]
        ):
            return "unknown_key"
        response["new_loan_id"] = self._insert("loans", "loan_id", **values)
        copy["status"] = "Prestado"
        self.held[member_id] += 1
        return None

    def _reserve(self, request, response):
        copy = self.rows["copies"].get(request["copy_id"])
        member_id = request["member_id"]
        request_date = request["request_date"]
        if not copy:
            return "copy_not_found"
        if copy["status"] != "Prestado":
            return "copy_not_on_loan"
        if None in (member_id, request_date):
            return "null_value"
        if member_id not in self.rows["members"]:
            return "unknown_key"
        response["new_reservation_id"] = self._insert(
            "reservations",
            "reservation_id",
            reservation_date=request_date,
            member_id=member_id,
            copy_id=copy["copy_id"],
        )
        return None

    def _take_back(self, request, response):
        loan_id = request["loan_id"]
        return_date = request["request_date"]
        if None in (loan_id, return_date):
            return "null_value"
        if loan_id not in self.stored_loans:
            return "unknown_key"
        if loan_id in self.returned:
            return "already_returned"
        loan = self.rows["loans"][loan_id]
        response["new_return_id"] = self._insert(
            "loan_returns", "return_id", return_date=return_date, loan_id=loan_id
        )
        self.returned.add(loan_id)
        self.held[loan["member_id"]] -= 1
        self.rows["copies"].get(loan["copy_id"], {})["status"] = "Disponible"
        if return_date > loan["due_date"]:
            response["fine_amount"] = (
                return_date - loan["due_date"]
            ).days * self.policy.daily_fine
            response["new_fine_id"] = self._insert(
                "fines",
                "fine_id",
                amount=response["fine_amount"],
                paid=False,
                return_id=response["new_return_id"],
            )
            self.fines_of[loan["member_id"]].append(
                self.rows["fines"][response["new_fine_id"]]
            )
        return None

    def _pay(self, request, _):
        if request["fine_id"] in self.stored_fines:
            self.rows["fines"][request["fine_id"]]["paid"] = True
