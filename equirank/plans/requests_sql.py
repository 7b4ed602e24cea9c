"""DuckDB reference query for run request validation."""

from equirank.plans.ingest_sql import UNIVERSE_MEMBERS

VALIDATE_RUN_REQUESTS = f"""
WITH checked AS (
    SELECT *, string_split(string_split(image, '/')[-1], ':')[1] AS algorithm,
           concat_ws(',',
               CASE WHEN train_period IS NULL OR validation_period IS NULL
                    THEN 'missing_cutoff' END,
               CASE WHEN train_period > validation_period THEN 'cutoff_order' END,
               CASE WHEN universe IS NULL
                         OR universe NOT IN (SELECT universe FROM ({UNIVERSE_MEMBERS}))
                    THEN 'unknown_universe' END,
               CASE WHEN backtest_config.number_of_stocks < 1 THEN 'bad_leg_size' END,
               CASE WHEN backtest_config.random_backtest AND backtest_config.n_simulations < 1
                    THEN 'bad_run_count' END
           ) AS problems
    FROM model_runs
)
SELECT model_id, problems = '' AS valid, problems, algorithm,
       user_id || '-' || universe || '-' || algorithm || '-' || (row_number() OVER alike - 1)
           AS model_name
FROM checked
WINDOW alike AS (PARTITION BY user_id, universe, algorithm ORDER BY requested_at, model_id)
"""
