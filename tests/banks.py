"""Bank datasets for the tests. All names, accounts and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import Tables, make_account, balance, customer, day

TINY_DATE = date(2025, 6, 30)


def tiny() -> Tables:
    """Build a three-customer dataset whose expected results can be computed by hand."""
    return {
        "customers": [customer(1), customer(2, 450), customer(3, None)],
        "products": [
            {"product_code": code, "product_group": group}
            for code, group in {1001: "Demand", 2001: "Term", 5501: "Consumer"}.items()
        ],
        "deposit_accounts": [
            make_account("A", 1, 1001, "2024-06-30"),
            make_account("B", 1, 9999, "2025-01-01", closed="2025-06-30"),
            make_account("C", 1, 2001, "2024-12-01", closed="2025-04-01"),
            make_account("Z", 9, 1001, "2024-01-01"),
        ],
        "loan_accounts": [
            make_account(
                "A",
                1,
                5501,
                "2024-01-01",
                closed="2025-07-01",
                first_disbursement_date="2024-09-01",
            ),
            make_account("M", 2, None, "2025-07-05"),
        ],
        "deposit_balances": [
            balance(TINY_DATE, "A", 600, (600, 500)),
            balance("2025-07-31", "A", 999),
            balance(TINY_DATE, "B", None),
            balance(TINY_DATE, "Z", 50),
        ],
        "loan_balances": [
            balance(TINY_DATE, "A", 400, (400, 500), debt_group=1),
            balance(TINY_DATE, "M", 100, (100, 0)),
        ],
    }


# November has no common snapshot date, February has no snapshots, and deposits have a later snapshot than loans.
_COMMON = [
    "2024-08-31",
    "2024-09-30",
    "2024-10-31",
    "2024-12-31",
    "2025-01-31",
    "2025-03-08",
    "2025-03-31",
]
_COMMON += ["2025-04-30", "2025-05-31", "2025-06-13", "2025-06-30"]
EDGE_CASE_DATES = {
    "deposit": [*_COMMON, "2024-11-30", "2025-07-04"],
    "loan": [*_COMMON, "2024-11-29"],
}

_AMOUNTS = [
    None,
    0,
    0,
    -5,
    "0.01",
    400,
    600,
    900,
    10**8,
    10**9,
    5 * 10**9,
    9 * 10**9,
    10**10,
    12 * 10**9,
    10**11,
]
_NAMES = [
    None,
    "",
    " ",
    "100% Co",
    "100 Co",
    "ĐRAVÊN Ltd",
    "đravên",
    "a_b\n'c'",
    "x" * 5000 + "Đravên",
]
_STATUSES = [None, "Active", "ACTIVE  ", " Active", "active\t", "Inactive"]
_PRODUCTS = {1: "A", 2: "A", 3: "a", 40: "B", 41: None, 5501: "C", 6000: "C", 7000: "D"}


def awkward(seed: int = 1) -> Tables:
    """Build an edge-case dataset with nulls, orphan keys, duplicate and conflicting rows, and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [-7, 0, 7_000_000_019, *range(1, 58)]

    def random_date(*offsets: int | None) -> date | None:
        offset = choice(offsets)
        return None if offset is None else TINY_DATE + timedelta(offset)

    def random_account(account_no: str, owner_id: int | None) -> dict:
        return make_account(
            account_no,
            owner_id,
            choice([1, 1, 1, 40, 40, *_PRODUCTS, None, 9999]),
            opened=random_date(None, 5, -90, -91, -365, -366, -900, -900, -45_000),
            closed=random_date(*[None] * 8, 1, 0, -89, -90),
            first_disbursement_date=random_date(None, None, -10, -400),
            maturity_date=random_date(None, 0, 1, 45, 180, 181),
        )

    tables = {
        "customers": [
            customer(
                customer_id,
                choice([None, 250, 490, 491, 549, 550, 600, 610, 620, 900]),
                choice(_STATUSES),
                customer_name=choice(_NAMES),
                tier_code=choice([None, "R1", "r1"]),
                occupation=choice([None, "Baker"]),
                branch_id=choice([None, 1, 1, 2, 99]),
                manager_id=choice([None, 1, 2, 3, 99]),
            )
            for customer_id in customer_ids
        ],
        "products": [
            {"product_code": code, "product_group": group}
            for code, group in _PRODUCTS.items()
        ],
        "branches": [
            {"branch_id": branch_id, "branch_name": "Harbour"} for branch_id in (1, 2)
        ],
        "managers": [
            {"manager_id": n, "department": name}
            for n, name in enumerate(["Retail", "retail", None], 1)
        ],
    }
    for account_type, dates in EDGE_CASE_DATES.items():
        accounts, balances = [], []
        for account_no in [f"{n:03}" for n in range(70)] + ["1", "001 "]:
            owner_id = choice([None, 404, *customer_ids[:52], *customer_ids[:3] * 3])
            accounts += [random_account(account_no, owner_id)] * choice(
                [0, 1, 1, 1, 1, 1, 1, 2]
            )
            accounts += [
                random_account(
                    account_no, choice([owner_id, choice(customer_ids[:52])])
                )
                for _ in range(choice([0, 0, 0, 1, 2]))
            ]
            is_dormant = rng.random() < 0.2
            for as_of in dates:
                for _ in range(choice([0, 1, 1, 1, 1, 2, 3])):
                    amount, *averages = (
                        0 if is_dormant else choice(_AMOUNTS[: choice([8, 8, 15])])
                        for _ in range(3)
                    )
                    debt_group = choice([*[1] * 25, None, -1, 0, 2, 3, 5, 9])
                    row = balance(
                        as_of,
                        account_no,
                        amount,
                        averages,
                        debt_group,
                        choice([1, 1, 2]),
                        choice([0, 1, 1, 1, 2, 60]),
                    )
                    reloaded_row = row | {"loaded_at": datetime(2025, 8, 1, 12)}
                    balances += choice([[row]] * 8 + [[row, row], [row, reloaded_row]])
        # The maximum amount that the decimal columns can hold.
        balances += [
            balance(as_of, "000", "99999999999999999.99", line_no=9)
            for as_of in map(day, dates[-4:])
        ] * 2
        rng.shuffle(balances)
        tables |= {
            f"{account_type}_accounts": accounts,
            f"{account_type}_balances": balances,
        }
    return tables
