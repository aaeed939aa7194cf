"""The matrix reports that can be expressed in DuckDB SQL."""

VALID_EMBEDDINGS = """
SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
"""

ORDER_COSTS = """
SELECT l_orderkey, sum(cost) AS total_cost, count(cost) AS priced_lines, count(*) - count(cost) AS unpriced_lines
FROM (SELECT l_orderkey, if(isfinite(l_quantity) AND isfinite(p_retailprice), l_quantity * p_retailprice, NULL) AS cost
      FROM lineitem LEFT JOIN part ON l_partkey = p_partkey)
GROUP BY l_orderkey
"""

COSINE_NEIGHBOURS = f"""
WITH vectors AS (SELECT * FROM ({VALID_EMBEDDINGS}) WHERE list_dot_product(embedding, embedding) > 0)
SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.embedding, b.embedding) AS similarity,
       row_number() OVER (PARTITION BY a.vec_id ORDER BY similarity DESC, b.vec_id)::INT AS rank
FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id QUALIFY rank <= 5
"""
