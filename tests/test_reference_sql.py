"""Each named query with reference SQL returns the same rows as DuckDB, on clean and odd data."""

import pytest

from kicksnap.plans import assortment_queries, listing_queries, price_queries, publishing, size_queries, stock_queries, table_queries
from kicksnap.plans.oracles import reference_sql
from tests.compare import assert_same

MODULES = (listing_queries, size_queries, table_queries, price_queries, stock_queries, assortment_queries, publishing)


def query_function(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(query_function(name)(spark, folder), folder, reference_sql()[name])
