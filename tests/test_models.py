"""Staging models and marts against their reference SQL on the shop tables."""

import pytest

from conftest import assert_same_rows, duck, sf_dir
from sparkmart.plans import shop
from sparkmart.plans.sql import reference_sql

JOBS = {
    "stg_customers": shop.stg_customers_job,
    "stg_products": shop.stg_products_job,
    "stg_orders": shop.stg_orders_job,
    "dim_customers": shop.dim_customers_job,
    "dim_products": shop.dim_products_job,
    "fct_orders": shop.fct_orders_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_model_matches_reference_sql(spark, name):
    data = sf_dir("0.01")
    got = JOBS[name](spark, data)
    want = duck(data, reference_sql(name))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_model_on_odd_rows(spark, name):
    data = sf_dir("0.01").replace("sf0.01", "odd")
    got = JOBS[name](spark, data)
    want = duck(data, reference_sql(name))
    assert_same_rows(got, want)
