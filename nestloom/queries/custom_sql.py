"""DuckDB SQL equivalents of the queries in :mod:`nestloom.queries.custom`."""

CUSTOM_COLLECTION_SQL = """
SELECT c_custkey AS id, c_name AS name, coalesce(any_value(c_acctbal), 0) AS balance,
    coalesce(list({'id': o_orderkey, 'status': o_orderstatus, 'total': o_totalprice} ORDER BY o_orderkey)
             FILTER (o_orderkey IS NOT NULL), []) AS orders
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
WHERE c_name IS NOT NULL
GROUP BY c_custkey, c_name
HAVING count(o_orderstatus) = count(o_orderkey) AND count(o_totalprice) = count(o_orderkey)
"""
