"""Declared schemas of the input tables and of the published segments.

The bank has two books, deposit and loan, each with an accounts table and a history of balance snapshots.
Accounts have the composite key (book, account_no), since account numbers are only unique within a book.
"""

from collections.abc import Mapping

DEPOSIT = "deposit"
LOAN = "loan"
BOOKS = (DEPOSIT, LOAN)

ACCOUNT_KEY = ("book", "account_no")
AMOUNT_COLUMNS = ("balance", "avg_balance_quarter", "avg_balance_year")

AMOUNT_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(38,2)"

Schema = Mapping[str, str]

CUSTOMER_ATTRIBUTES_SCHEMA: Schema = {
    "customer_id": "bigint",
    "customer_name": "string",
    "tier_code": "string",
    "tier_name": "string",
    "tier_type": "string",
    "customer_class": "string",
    "district": "string",
    "age_group": "string",
    "occupation": "string",
    "status": "string",
    "risk_score": "int",
}
_ACCOUNT_SCHEMA = {
    "account_no": "string",
    "customer_id": "bigint",
    "product_code": "bigint",
    "open_date": "date",
    "close_date": "date",
}
_BALANCE_SCHEMA = {
    "snapshot_date": "date",
    "account_no": "string",
    "line_no": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE),
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "customers": {
        **CUSTOMER_ATTRIBUTES_SCHEMA,
        "branch_id": "bigint",
        "manager_id": "bigint",
    },
    "products": {
        "product_code": "bigint",
        "product_group": "string",
        "product_name": "string",
    },
    "branches": {"branch_id": "bigint", "branch_name": "string"},
    "managers": {
        "manager_id": "bigint",
        "manager_name": "string",
        "department": "string",
    },
    "deposit_accounts": {**_ACCOUNT_SCHEMA, "maturity_date": "date"},
    "loan_accounts": {
        **_ACCOUNT_SCHEMA,
        "first_disbursement_date": "date",
        "maturity_date": "date",
    },
    "deposit_balances": {**_BALANCE_SCHEMA, "loaded_at": "timestamp_ntz"},
    "loan_balances": {
        **_BALANCE_SCHEMA,
        "debt_group": "int",
        "loaded_at": "timestamp_ntz",
    },
}
LEDGER_SCHEMA: Schema = {"book": "string", **TABLE_SCHEMAS["loan_balances"]}

BALANCE_TABLES = ("deposit_balances", "loan_balances")
SEGMENTATION_TABLES = (
    "customers",
    "products",
    "deposit_accounts",
    "loan_accounts",
    *BALANCE_TABLES,
)
# Columns used only by reports and feeds. Segmentation does not require them.
REPORT_COLUMNS = frozenset(
    {"branch_id", "manager_id", "product_name", "maturity_date", "line_no", "loaded_at"}
)

SEGMENTS_SCHEMA: Schema = {
    "as_of_date": "date",
    **CUSTOMER_ATTRIBUTES_SCHEMA,
    "worst_debt_group": "int",
    "current_deposit_balance": TOTAL_TYPE,
    "avg_deposit_balance_90d": TOTAL_TYPE,
    "avg_deposit_balance_365d": TOTAL_TYPE,
    "current_loan_balance": TOTAL_TYPE,
    "avg_loan_balance_90d": TOTAL_TYPE,
    "avg_loan_balance_365d": TOTAL_TYPE,
    "total_relationship_value": TOTAL_TYPE,
    "net_position": TOTAL_TYPE,
    "balance_ratio": "double",
    "deposit_share": "double",
    "loan_share": "double",
    "num_deposit_accounts": "bigint",
    "num_loan_accounts": "bigint",
    "num_products": "bigint",
    "num_product_group": "bigint",
    "first_relationship_date": "date",
    "relationship_tenure_days": "int",
    "num_active_accounts": "bigint",
    "num_closed_accounts_90d": "bigint",
    "deposit_trend_ratio": "double",
    "loan_trend_ratio": "double",
    "relationship_trend_ratio": "double",
    "value_segment": "string",
    "relationship_segment": "string",
    "product_segment": "string",
    "life_cycle_segment": "string",
    "risk_flag": "string",
    "value_flag": "string",
    "risk_segment": "string",
    "has_collateral_loan": "int",
    "final_segmentation_priority": "int",
    "final_segmentation": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in schema.items())
