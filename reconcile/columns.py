"""Names shared by every reconciliation job: the key, the compared columns and the null token."""

KEY = "rowkey"

# Text written in place of a missing value before two extracts are compared.
NULL_TOKEN = "NULL"

# The 25 compared policy columns, in report order (policy, premiums, limits, deductibles).
POLICY_COLUMNS = [
    "plcy_nb", "all_cov_term_prem", "num_coverages_policy",
    "pip_term_prem", "apip_term_prem", "comp_term_prem", "ers_term_prem", "bi_term_prem",
    "coll_term_prem", "pd_term_prem", "rr_term_prem", "mbi_term_prem", "mp_term_prem",
    "ers_limit", "bi_limit", "pd_limit", "rr_limit", "mp_limit", "apip_limit", "pip_limit",
    "apip_ded", "coll_ded", "comp_ded", "mbi_ded", "pip_ded",
]

# Columns an extract carries besides the key and the compared columns.
EXTRA_COLUMNS = ["src_system", "last_modified", "remarks"]

# Every column of an extract, in the left extract's order.
EXTRACT_COLUMNS = [KEY] + POLICY_COLUMNS + EXTRA_COLUMNS

LEFT, RIGHT = "left", "right"
