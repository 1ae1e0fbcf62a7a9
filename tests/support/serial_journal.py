"""Sequential reference implementation and data generator for journals whose requests refer to earlier receipts."""

from datetime import date, datetime, timedelta
from random import Random

from duecard import Policy
from tests.support.serial_desk import SerialDesk

RECEIPT_COLUMNS = (
    "seq",
    "kind",
    "outcome",
    "new_id",
    "closed_loan_id",
    "affected_fine_id",
    "fine_amount",
)


class SerialJournal(SerialDesk):
    def __init__(self, tables, policy=Policy()):
        super().__init__(tables, policy)
        self.nameable = {
            "loan_id": set(self.stored_loans),
            "fine_id": set(self.stored_fines),
        }
        self.stored_loans, self.stored_fines = self.rows["loans"], self.rows["fines"]
        self.answers = {}

    def serve_log(self):
        return [
            self.receipt(request)
            for _, request in sorted(self.rows["desk_journal"].items())
        ]

    def receipt(self, request):
        resolved_ids = {key: self._named(request, key) for key in self.nameable}
        response = self.answers[request["seq"]] = self.serve(request | resolved_ids)
        fine = self.rows["fines"].get(
            (
                resolved_ids["fine_id"]
                if request["kind"] == "payment"
                else response["new_fine_id"]
            ),
            {},
        )
        new_ids = [
            response[f"new_{entity}_id"] for entity in ("loan", "reservation", "return")
        ]
        closed_loan_id = (
            None if response["new_return_id"] is None else resolved_ids["loan_id"]
        )
        ids = (
            next((new_id for new_id in new_ids if new_id is not None), None),
            closed_loan_id,
            fine.get("fine_id"),
        )
        return dict(
            zip(
                RECEIPT_COLUMNS,
                (
                    request["seq"],
                    request["kind"],
                    response["outcome"],
                    *ids,
                    fine.get("amount"),
                ),
            )
        )

    def roll_over(self):
        """Archive settled rows and process requests month by month.

        Return the lineage as sorted (table_name, row_key, parent_id, seq, archived_on) tuples.
        """
        requests = sorted(
            self.table("desk_journal"), key=lambda request: request["seq"]
        )
        archive_dates = {}
        for month in sorted(
            {request["requested_at"].date().replace(day=1) for request in requests}
        ):
            archive_dates = (
                dict.fromkeys(self._settled_rows(month), month) | archive_dates
            )
            for request in requests:
                if request["requested_at"].date().replace(day=1) == month:
                    self.receipt(request)
        lineage = []
        for name, parent_column in (
            ("loans", "copy_id"),
            ("loan_returns", "loan_id"),
            ("fines", "return_id"),
        ):
            new_id_column = f"new_{name.removeprefix('loan_').removesuffix('s')}_id"
            seq_by_new_id = {
                response[new_id_column]: seq for seq, response in self.answers.items()
            }
            for key, row in self.rows[name].items():
                lineage.append(
                    (
                        name,
                        key,
                        row[parent_column],
                        seq_by_new_id.get(key),
                        archive_dates.get((name, key)),
                    )
                )
        return sorted(lineage)

    def _settled_rows(self, cutoff):
        returns = self.table("loan_returns")
        fines = self.table("fines")
        unpaid_return_ids = {fine["return_id"] for fine in fines if not fine["paid"]}
        unsettled_loan_ids = {
            row["loan_id"]
            for row in returns
            if row["return_date"] >= cutoff or row["return_id"] in unpaid_return_ids
        }
        candidate_loan_ids = {
            key for key, row in self.rows["loans"].items() if row["loan_date"] < cutoff
        } - unsettled_loan_ids
        settled_loan_by_return = {
            row["return_id"]: row["loan_id"]
            for row in returns
            if row["loan_id"] in candidate_loan_ids
        }
        return [
            *(("loans", key) for key in settled_loan_by_return.values()),
            *(("loan_returns", key) for key in settled_loan_by_return),
            *(
                ("fines", fine["fine_id"])
                for fine in fines
                if fine["return_id"] in settled_loan_by_return
            ),
        ]

    def _named(self, request, key):
        if request["origin_seq"] is None:
            return (
                request[key]
                if request[key] is None or request[key] in self.nameable[key]
                else "unknown"
            )
        generated_id = self.answers.get(request["origin_seq"], {}).get(f"new_{key}")
        return "unknown" if generated_id is None else generated_id


def generate_journal(tables, seed, size=1_500):
    """Generate random requests against the stored `tables`, whose rows must be dicts.

    Only a few members and copies are used, so most requests depend on earlier ones.
    """
    rng, requests = Random(seed), []
    ids = {
        name: [next(iter(row.values())) for row in rows]
        for name, rows in tables.items()
    }
    member_ids = ids["members"][:25]
    copy_ids = ids["copies"][:30]

    def pick_foreign_key(keys):
        return rng.choices([rng.choice(keys), keys[1], -1000, None], [70, 26, 2, 2])[0]

    def pick_origin_seq(kind):
        recent_seqs = [
            request["seq"] for request in requests if request["kind"] == kind
        ][-6:] or [0]
        return rng.choices(
            [rng.choice(recent_seqs), rng.randrange(size) * 2**33, seq], [94, 5, 1]
        )[0]

    for index in range(size):
        seq, requested_at = index * 2**33, datetime(2026, 6, 10) + timedelta(
            days=index * 70 / size + rng.randint(-3, 3)
        )
        kind = rng.choices(
            ["loan", "return", "payment", "reservation", "Return"], [20, 45, 30, 4, 1]
        )[0]
        request_date = None if rng.random() < 0.02 else requested_at.date()
        request = {
            "seq": seq,
            "requested_at": requested_at,
            "kind": kind,
            "request_date": request_date,
        }
        if kind in ("loan", "reservation"):
            due_date = rng.choices(
                [date(2027, 1, 1), requested_at.date(), date(2020, 1, 1)], [85, 13, 2]
            )[0]
            request |= {
                "member_id": pick_foreign_key(member_ids),
                "copy_id": pick_foreign_key(copy_ids),
                "employee_id": pick_foreign_key(ids["employees"]),
            }
            request |= {"due_date": due_date}
        else:
            key, stored_ids = (
                ("fine_id", ids["fines"])
                if kind == "payment"
                else ("loan_id", ids["loans"])
            )
            if rng.random() < 0.2:
                request |= {
                    key: pick_foreign_key(
                        [*stored_ids, *range(max(stored_ids), max(stored_ids) + 9)]
                    ),
                    "request_date": date(2023, 1, 1),
                }
            if rng.random() < 0.85:
                request["origin_seq"] = pick_origin_seq(
                    "return" if kind == "payment" else "loan"
                )
        requests.append(request)
    return rng.sample(requests, size) + requests[:: size // 20]
