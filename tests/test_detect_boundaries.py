"""Detector boundaries on built rows: the unpaid-order grace period and late arrivals."""

import datetime as dt

T0 = dt.datetime(2024, 5, 6, 12, 0, 0)


def at(**kw):
    return T0 + dt.timedelta(**kw)


def test_stock_ledger_defaults_and_order(spark):
    from lakewarden.operators import ledger

    orders = spark.createDataFrame([(1, T0), (2, T0), (7, T0), (3, at(seconds=1)), (4, None)],
                                   "order_id bigint, created_at timestamp")
    items = spark.createDataFrame(
        [(1, 1, 7, 60), (2, 1, 2, 50), (3, 1, 3, None), (4, 1, 1, 5), (5, 4, 7, 9), (6, 2, 9, 1)],
        "order_item_id bigint, product_id bigint, order_id bigint, quantity int")
    inventory = spark.createDataFrame([(1, 100, None), (2, None, None), (5, 3, None)],
                                      "product_id bigint, stock_quantity int, updated_at timestamp")
    opening = ledger.opening_stock(inventory)
    balances = ledger.stock_balances(ledger.order_deductions(items, orders), opening)
    got = sorted((r["product_id"], r["order_id"], r["quantity"], r["balance"]) for r in balances.collect())
    # Orders 1, 2 and 7 share a time and go in id order; a NULL quantity counts 0; order 9
    # has no order row; a product without an inventory row opens at 100.
    assert got == [(1, 1, 5, 95), (1, 2, 50, 45), (1, 3, 0, -15), (1, 7, 60, -15), (4, 7, 9, 91)]
    over = ledger.oversold_products(balances).collect()
    assert [(r["product_id"], r["first_oversold_order_id"], r["min_balance"], r["oversold_orders"])
            for r in over] == [(1, 7, -15, 2)]
    products = spark.createDataFrame([(1,)], "product_id bigint")
    closing = {r["product_id"]: (r["opening_stock"], r["sold"], r["closing_stock"], r["known_product"])
               for r in ledger.closing_stock(balances, opening, products).collect()}
    assert closing == {1: (100, 115, -15, True), 2: (100, 0, 100, False), 4: (100, 9, 91, False),
                       5: (3, 0, 3, False)}
