"""Pieces of the reference SQL that states what the jobs return.

The SQL (DuckDB dialect) renders values with the same text rules as the
library, so a job's result can be compared with a query written
independently of Spark.  The column list is the source table's schema.
"""

from __future__ import annotations

# Columns of the risk results source table, in table order, with their kinds.
RISK_COLUMNS = [
    ("req_id", "string"), ("seq_no", "string"), ("priority", "int"), ("warn_level", "int"),
    ("channel", "string"), ("organ", "string"), ("tran_type", "string"), ("operate_code", "string"),
    ("operate_desc", "string"), ("trade_time", "timestamp"), ("kafaka_time", "timestamp"), ("storm_time", "timestamp"),
    ("time_stamp", "long"), ("question", "string"), ("answer", "string"), ("if_success", "string"),
    ("fail_reason", "string"), ("acc_rst_code", "string"), ("acc_rst_desc", "string"), ("acc_rst_time", "timestamp"),
    ("is_queried", "string"), ("remark", "string"), ("country", "string"), ("organization_id", "string"),
    ("is_hit", "string"), ("ip", "string"), ("txn_device", "string"), ("cur_auth_mode", "string"),
    ("rcv_bank", "string"), ("rcv_branch", "string"), ("rcv_name", "string"), ("rcv_acc_no", "string"),
    ("session_id", "string"), ("trn_type", "string"), ("trn_amt", "decimal"), ("trn_time", "timestamp"),
    ("open_acc_time", "date"), ("opt_auth_mode", "string"), ("cst_no", "string"), ("sum_money", "decimal"),
    ("limit_amt_day", "decimal"), ("limit_amt", "decimal"), ("term", "string"), ("free_amt", "decimal"),
    ("ctf_no", "string"), ("ctf_type", "string"), ("payer_acc", "string"), ("payer_balance", "decimal"),
    ("core_cst_no", "string"), ("batch_num", "string"), ("term_id", "string"), ("is_set_question", "string"),
    ("phone_no", "string"), ("cst_name", "string"), ("area", "string"), ("province", "string"),
    ("largedelay", "string"), ("delayno", "string"), ("orgno", "string"), ("post_action", "string"),
    ("if_release", "string"), ("terminal", "string"), ("react_result_code", "string"), ("react_result_name", "string"),
    ("release_key_id", "string"), ("strategy_id_hit", "string"), ("is_risk", "string"), ("status", "string"),
]

# Columns of the customer master table, in table order, with their kinds.
CUSTOMER_COLUMNS = [
    ("cst_no", "string"), ("cst_name", "string"), ("ctf_type", "string"), ("ctf_no", "string"),
    ("phone_no", "string"), ("area", "string"), ("province", "string"), ("open_acc_time", "date"),
    ("core_cst_no", "string"), ("cst_status", "string"), ("updated_at", "timestamp"),
]


def text_of(name: str, kind: str, null_token: str | None = "NULL") -> str:
    """DuckDB text of one column under the dump rendering rules."""
    if kind == "string":
        expr = name
    elif kind == "timestamp":
        expr = f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')"
    elif kind == "date":
        expr = f"strftime({name}, '%Y-%m-%d')"
    else:
        expr = f"CAST({name} AS VARCHAR)"
    return expr if null_token is None else f"COALESCE({expr}, '{null_token}')"


def rendered_list(columns, upper: bool = True, null_token: str | None = "NULL") -> str:
    return ", ".join(f'{text_of(n, k, null_token)} AS "{n.upper() if upper else n}"'
                     for n, k in columns)


def qualifier_list(columns) -> str:
    return ", ".join(f'"{n.upper()}"' for n, _ in columns)


def latest_order(columns=RISK_COLUMNS, first=("time_stamp", "seq_no")) -> str:
    names = list(first) + [n for n, _ in columns if n not in first]
    return ", ".join(f"{n} DESC NULLS LAST" for n in names)


def customer_cells_sql() -> str:
    return ("SELECT cst_no AS row_key, 'info' AS family, qualifier, cell_value FROM "
            f"(SELECT cst_no, {rendered_list(CUSTOMER_COLUMNS[1:], null_token=None)} FROM cust_profiles) "
            f"UNPIVOT (cell_value FOR qualifier IN ({qualifier_list(CUSTOMER_COLUMNS[1:])}))")


def fill(template: str, columns=RISK_COLUMNS) -> str:
    """Fill the column-dependent parts of a reference query."""
    shown = ["req_id", "seq_no", "priority", "channel", "trade_time", "time_stamp", "trn_time",
             "open_acc_time", "cst_no", "remark", "status"]
    return template.format(order=latest_order(columns),
                           rendered=rendered_list(columns[1:]),
                           qualifiers=qualifier_list(columns[1:]),
                           all_text=", ".join(text_of(n, k) for n, k in columns),
                           shown=", ".join(shown),
                           customer_text=rendered_list(CUSTOMER_COLUMNS[1:], null_token=None),
                           customer_qualifiers=qualifier_list(CUSTOMER_COLUMNS[1:]),
                           customer_cells=customer_cells_sql())
