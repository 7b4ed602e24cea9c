"""DuckDB reference queries for the model studies that can be expressed in SQL."""

from itertools import combinations

from equirank.columns import FEATURES, LABEL
from equirank.plans.datasets_sql import PREPARE_DATASETS

_PAIR_STATISTICS = ", ".join(
    f"""{{'column_a': '{a}', 'column_b': '{b}', 'n_pairs': count({a} + {b}),
          'correlation': nullif(corr({a}, {b}), 'NaN'::DOUBLE)}}"""
    for a, b in combinations(sorted([LABEL, *FEATURES]), 2)
)

FEATURE_CORRELATIONS = f"""
SELECT unnest(pairs, recursive := true)
FROM (SELECT [{_PAIR_STATISTICS}] AS pairs FROM ({PREPARE_DATASETS}) WHERE split = 'train')
"""
