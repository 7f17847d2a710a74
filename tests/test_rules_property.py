"""Rule tagging against a plain reading of the rules, on generated rows."""

from hypothesis import given, settings, strategies as st

from larder.operators import quality
from larder.plans.catalogue import rules_for

SCHEMA = "order_detail_code bigint, order_number bigint, quantity int, unit_cost int, unit_price int, unit_sale_price int"
value = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
rows = st.lists(st.tuples(value, value, value, value, value, value), max_size=12)


def expected_reason(r):
    odc, on, q, cost, price, sale = r
    reason = None
    if odc is None:
        reason = "PK ORDER_DETAIL_CODE is NULL"
    if on is None:
        reason = "FK ORDER_NUMBER is NULL"
    for name, v in (("QUANTITY", q), ("UNIT_COST", cost), ("UNIT_PRICE", price), ("UNIT_SALE_PRICE", sale)):
        if v is None or v <= 0:
            reason = f"{name} is NULL/<=0"
    return reason


@settings(max_examples=15, deadline=None)
@given(rows)
def test_tagging_and_split(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    rules = rules_for("ORDER_DETAILS")
    tagged = quality.tag_rows(df, rules).collect()
    got = sorted(((tuple(r[:6]), r.reject_reason) for r in tagged), key=lambda x: (repr(x[0]), repr(x[1])))
    assert got == \
        sorted(((r, expected_reason(r)) for r in data), key=lambda x: (repr(x[0]), repr(x[1])))
    good, bad = quality.apply_rules(df, rules)
    assert good.count() + bad.count() == len(data)
    assert quality.accepted(df, rules).count() == sum(1 for r in data if expected_reason(r) is None)
