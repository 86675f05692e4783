"""Table contract and shared-email checks on built customer rows."""

from lakewarden.functions.envelope import CUSTOMERS_SCHEMA
from lakewarden.operators import checks as chk
from lakewarden.plans.quality import CUSTOMER_LIMITS

# Made-up customers for the test, with odd rows: NULL and repeated keys,
# multi-byte names, a 100-character email (allowed) and a 101-character one.
ROWS = [
    (None, "Ann", "Lee", "ann@example.com"),
    (None, "Bo", "Kim", None),
    (5, "Cy", "Ode", "CY@example.com "),
    (5, "Cy", "Ode", "cy@example.com"),
    (6, "김" * 51, "Park", " cy@Example.com"),
    (7, "李" * 50, "x" * 51, "a" * 88 + "@example.com"),
    (8, "Di", None, "a" * 89 + "@example.com"),
    (9, None, "Eve", "e.ve@example.com"),
    (10, "Fay", "Gu", "eve@example.com"),
]


def test_customer_contract(spark):
    df = spark.createDataFrame(ROWS, CUSTOMERS_SCHEMA)
    got = sorted((r["rule"], r["customer_id"], r["rows"])
                 for r in chk.contract_violations(df, "customer_id", CUSTOMER_LIMITS).collect())
    assert got == sorted([("NULL_KEY", None, 2), ("DUPLICATE_KEY", 5, 2), ("FIRST_NAME_TOO_LONG", 6, 1),
                          ("LAST_NAME_TOO_LONG", 7, 1), ("EMAIL_TOO_LONG", 8, 1)], key=repr)


def test_shared_emails_ignore_case_and_surrounding_space(spark):
    df = spark.createDataFrame(ROWS, CUSTOMERS_SCHEMA)
    rows = chk.shared_values(df, "customer_id", chk.normalized_email(), "email_normalized",
                             "customers", "customer_ids").collect()
    assert [(r["email_normalized"], r["customers"], r["customer_ids"]) for r in rows] == \
        [("cy@example.com", 2, [5, 6])]
