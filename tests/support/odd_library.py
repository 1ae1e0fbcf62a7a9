"""A small random library dataset covering the edge cases that the schemas allow.

It includes orphan rows for every foreign key, hot keys that account for a third of a table, negative and
64-bit IDs, skewed dates, and frequent conflicts in the desk log and staged dumps. All names, contact details
and corrupted payloads are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from duecard.schema import TABLES

_NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "Anna",
    "Ane",
    "Straße",
    "José",
    "José",
    'O\'Neil "Jr"',
    "鹿𠀋",
    "鹿",
    "",
    " ",
    "Жол",
]
_TITLES = [
    "El mar",
    " el  MAR ",
    "El mar, tomo 2",
    "Große Reise",
    "¿Qué?",
    "",
    'Los "otros"',
    "灯\\舟",
    "a\tb\nc",
]
_STATUSES = (
    ["Disponible"] * 9
    + ["Prestado"] * 4
    + ["disponible", "Disponible ", "PRESTADO", ""]
)
_DATES = [
    date.fromisoformat(day)
    for day in (
        "2023-12-20",
        "2024-01-01",
        "2025-05-31",
        "2025-12-25",
        "2026-02-28",
        "2026-05-30",
    )
]

_INVALID_VALUES_BY_TYPE = {
    "bigint": [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1.0",
        "1e2",
        "١",
        "-",
        "9223372036854775808",
    ],
    "int": ["", "2147483648", "12.5", "x"],
    "date": [
        "",
        "2025-02-29",
        "2025-1-05",
        "2025-01-05 ",
        "0000-01-01",
        "05/01/2025",
        "2025-01-05T00:00",
    ],
    "decimal(10,2)": [
        "",
        "1,5",
        ".5",
        "5.",
        "1e1",
        "99999999.995",
        "-100000000",
        "NaN",
    ],
    "boolean": ["", "TRUE", "t", "1"],
}
_VALID_VALUES_BY_TYPE = {
    "int": ["999", "1000", "-5", "02020"] + ["1999"] * 9,
    "date": ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    + ["2025-01-05"] * 16,
    "decimal(10,2)": [
        "0",
        "1.005",
        "-0.004",
        "-0.005",
        "99999999.994",
        "007.5",
        "2.00",
        "3",
    ],
    "boolean": ["true", "false", None],
}


def generate_edge_case_tables(seed):
    """Generate rows for all stored tables and both raw inputs."""
    rng = Random(seed)

    def generate_ids(count):
        return [
            number if number % 3 else number * 2**33
            for number in rng.sample(range(-9, count * 3), count)
        ]

    def pick_foreign_key(keys):
        """Pick a random key, returning the hot key a third of the time and occasionally an orphan key."""
        draw = rng.random()
        return (
            keys[0]
            if draw < 0.33
            else -1000 - rng.randrange(3) if draw < 0.37 else rng.choice(keys)
        )

    def pick_date():
        return rng.choice(_DATES) + timedelta(
            rng.choice([0, 0, 0, -1, 1, 2, -20, -40, -95])
        )

    def sample_with_orphans(keys, fraction):
        return rng.sample(keys, int(len(keys) * fraction)) + [-1000, -1001]

    names = generate_ids(40)
    employees = generate_ids(6)
    members = generate_ids(150)
    books = generate_ids(60)
    copies = generate_ids(160)
    loans = generate_ids(600)
    categories = names[:4]
    publishers = names[4:8]
    authors = names[8:]
    kinds = (
        ["category"] * 4 + ["publisher"] * 4 + ["author"] * 30 + ["Author", "publisher"]
    )
    tables = {
        "catalog_names": [
            (key, kind, rng.choice(_NAMES)) for key, kind in zip(names, kinds)
        ],
        "employees": [(key, rng.choice(_NAMES[:3]), "Mostrador") for key in employees],
        "members": [
            (key, rng.choice(_NAMES), *_generate_contacts(rng, n))
            for n, key in enumerate(members)
        ],
        "books": [
            (
                key,
                rng.choice(_TITLES),
                1999,
                pick_foreign_key(categories + authors[:1]),
                pick_foreign_key(publishers),
            )
            for key in books
        ],
        "book_authors": sorted(
            {
                (rng.choice([*books, -1000]), pick_foreign_key(authors))
                for _ in range(70)
            }
        ),
        "copies": [
            (
                key,
                1,
                rng.choice(_STATUSES),
                rng.choice(["", "b", "B", "é"]),
                pick_foreign_key(books),
            )
            for key in copies
        ],
        "reservations": [
            (key, pick_date(), pick_foreign_key(members), pick_foreign_key(copies))
            for key in generate_ids(200)
        ],
    }
    loan_dates = {key: pick_date() for key in loans}
    tables["loans"] = [
        (
            key,
            start,
            start + timedelta(rng.choice([0, 1, 14])),
            pick_foreign_key(members),
            pick_foreign_key(copies),
            pick_foreign_key(employees),
        )
        for key, start in loan_dates.items()
    ]
    returned_loans = sample_with_orphans(loans, 0.65)
    returns = generate_ids(len(returned_loans))
    tables["loan_returns"] = [
        (
            key,
            loan_dates.get(loan_id, _DATES[0])
            + timedelta(rng.choice([-3, 0, 1, 1, 2, 14, 15, 400])),
            loan_id,
        )
        for key, loan_id in zip(returns, returned_loans)
    ]
    fined_returns = sample_with_orphans(returns, 0.3)
    fines = generate_ids(len(fined_returns))
    amounts = [
        Decimal(amount) for amount in ("0.00", "0.50", "1.00", "1.00", "99999999.99")
    ]
    tables["fines"] = [
        (key, rng.choice(amounts), rng.choice([True, True, False, None]), return_id)
        for key, return_id in zip(fines, fined_returns)
    ]

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def generate_request(seq):
        kind = rng.choice(
            ["loan"] * 8
            + ["return"] * 7
            + ["reservation"] * 3
            + ["payment"] * 3
            + ["LOAN"]
        )
        requested_at = datetime(2026, 6, 1) + timedelta(minutes=rng.randrange(5000))
        row = {"seq": seq, "kind": kind, "requested_at": requested_at}
        if kind == "payment":
            return row | {"fine_id": maybe_null(pick_foreign_key(fines))}
        row["request_date"] = maybe_null(
            rng.choice([_DATES[0] - timedelta(200)] * 5 + [date(2026, 6, 1)])
        )
        if kind == "return":
            return row | {
                "loan_id": maybe_null(
                    rng.choice([pick_foreign_key(loans)] * 20 + [max(loans) + 1])
                )
            }
        row |= {
            "member_id": maybe_null(pick_foreign_key(members)),
            "copy_id": maybe_null(pick_foreign_key(copies)),
        }
        if kind == "reservation":
            return row
        due_date = rng.choice([date(2026, 6, 1)] * 3 + [_DATES[0]])
        return row | {
            "due_date": maybe_null(due_date),
            "employee_id": maybe_null(pick_foreign_key(employees)),
        }

    tables["desk_requests"] = _add_redelivered_rows(
        rng, [generate_request(seq) for seq in generate_ids(1500)]
    )
    tables["import_rows"] = _add_redelivered_rows(rng, _generate_staged_lines(rng))
    return tables


def _generate_contacts(rng, index):
    """Generate a phone number and a unique email that often match another member's after normalization."""
    phones = [f"555-01{rng.randrange(60):02}", f"(555)01{rng.randrange(60):02}"]
    emails = [
        f"user{index // 3}@example.org",
        f"USER{index // 3}@example.org ",
        f"own{index}@example.org",
    ]
    return rng.choice(["", "0", "s/n", "123456", *phones]), (
        " " * index if index < 2 else emails[index % 3]
    )


def _add_redelivered_rows(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_staged_lines(rng):
    """Generate short statements over a small key range to force collisions. Statement IDs repeat across tables."""
    lines = []
    for table in TABLES.values():
        for statement_id in range(-3, 110):
            for _ in range(rng.choice([1, 1, 1, 2, 2, 3])):
                table_name = table.name if rng.random() < 0.99 else table.name.title()
                lines.append(
                    (statement_id * 2**31, table_name, _generate_payload(rng, table))
                )
    rng.shuffle(lines)
    return [(line_id * 5 - 40, *line) for line_id, line in enumerate(lines)]


def _generate_payload(rng, table):
    values = {
        field.name: _generate_staged_value(rng, field)
        for field in table.fields
        if rng.random() < 0.99
    }
    if rng.random() < 0.2:
        values.pop("paid", None)
        values = (
            {"Name": "undeclared", "loan_date": "not this table's", **values}
            if table.name != "loans"
            else values
        )
    payload = json.dumps(
        values, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    if rng.random() < 0.96:
        return rng.choice([payload, f" {payload}\n"])
    malformed_payloads = [
        payload[:-1],
        f"[{payload}]",
        payload + payload,
        f"{payload},{{}}]",
        f"{payload} x",
    ]
    return rng.choice([None, "", "[]", "null", '"x"', *malformed_payloads])


def _generate_staged_value(rng, field):
    draw = rng.random()
    if draw < 0.01:
        return None
    if field.limit:
        if draw < 0.03:
            return rng.choice(
                [
                    "x" * (field.limit + 1),
                    " " * field.limit + "x",
                    "x" * field.limit + "\t",
                ]
            )
        if field.name == "email" and draw > 0.1:
            return rng.choice(["user{}@example.org", "User{}@example.org"]).format(
                rng.randrange(30, 70)
            )
        return rng.choice(
            [*_NAMES, *_TITLES[:2], "𠀋" * field.limit, "padded" + " " * field.limit]
        )
    if draw < 0.025:
        return rng.choice(_INVALID_VALUES_BY_TYPE[field.type])
    if field.type == "bigint":
        return rng.choice(["{}", "{}", "{:04}"]).format(
            rng.randrange(-2, 30 if field.parent else 34)
        )
    return rng.choice(_VALID_VALUES_BY_TYPE[field.type])
