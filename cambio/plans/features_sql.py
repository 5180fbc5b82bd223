"""Reference SQL (DuckDB dialect) stating what the feature and serving jobs return."""

from cambio.plans.bars_sql import CURRENT_BARS_CTE

_FEATURES = [
    "closing_price",
    "highest_price",
    "lowest_price",
    "opening_price",
    "volume",
    "avg_volume_weight",
]

SERIES_CTE = f"""{CURRENT_BARS_CTE},
series AS (SELECT * FROM current WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)})"""

_STATS = f"""stats AS (
  SELECT ticker, count(*) AS n,
         [{", ".join(f"avg({c})" for c in _FEATURES)}] AS feature_mean,
         [{", ".join(f"stddev_samp({c})" for c in _FEATURES)}] AS feature_sd
  FROM series GROUP BY ticker
)"""


def _z(x: str, mean: str, sd: str) -> str:
    return f"CASE WHEN {sd} IS NULL OR {sd} = 0 THEN 0.0 ELSE ({x} - {mean}) / {sd} END"


_SCALED = f"""scaled AS (
  SELECT s.ticker, s.time, s.closing_price,
         [{", ".join(_z(f"s.{c}", f"st.feature_mean[{i + 1}]", f"st.feature_sd[{i + 1}]") for i, c in enumerate(_FEATURES))}] AS scaled
  FROM series s JOIN stats st USING (ticker)
)"""

_W = "WINDOW w AS (PARTITION BY ticker ORDER BY time)"

FEATURE_STATS_SQL = f"WITH {SERIES_CTE}, {_STATS} SELECT * FROM stats"

STANDARDIZE_FEATURES_SQL = f"WITH {SERIES_CTE}, {_STATS}, {_SCALED} SELECT ticker, time, scaled FROM scaled"

LAG_FEATURES_SQL = f"""WITH {SERIES_CTE}, {_STATS}, {_SCALED}
SELECT ticker, time, [{", ".join(f"lag(scaled, {i}) OVER w" for i in range(1, 25))}] AS lags
FROM scaled {_W}"""

LEAD_TARGETS_SQL = f"""WITH {SERIES_CTE}
SELECT ticker, time, {", ".join(f"lead(closing_price, {h}) OVER w AS price_t{h}" for h in (1, 2, 3))}
FROM series {_W}"""

WINDOW_ROW_COUNTS_SQL = f"""WITH {SERIES_CTE}
SELECT ticker, count(*) AS n_rows, greatest(count(*) - 3, 0) AS n_with_leads,
       greatest(count(*) - 27, 0) AS n_complete
FROM series GROUP BY ticker"""

_COMPLETE = f"""numbered AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY ticker) AS m,
         [{", ".join(f"lag(scaled, {i}) OVER w" for i in range(24, 0, -1))}, scaled] AS sequence,
         [{", ".join(f"lead(closing_price, {h}) OVER w" for h in (1, 2, 3))}] AS target
  FROM scaled {_W}
), complete AS (SELECT * FROM numbered WHERE rn > 24 AND rn <= m - 3),
tstats AS (
  SELECT ticker, count(*) AS n_examples,
         [{", ".join(f"avg(target[{h}])" for h in (1, 2, 3))}] AS target_mean,
         [{", ".join(f"stddev_samp(target[{h}])" for h in (1, 2, 3))}] AS target_sd
  FROM complete GROUP BY ticker
), examples AS (
  SELECT c.ticker, c.time, c.sequence, c.target,
         [{", ".join(_z(f"c.target[{h}]", f"t.target_mean[{h}]", f"t.target_sd[{h}]") for h in (1, 2, 3))}] AS target_scaled
  FROM complete c JOIN tstats t USING (ticker)
)"""

_TRAINING = f"WITH {SERIES_CTE}, {_STATS}, {_SCALED}, {_COMPLETE}"

TARGET_STATS_SQL = f"{_TRAINING} SELECT * FROM tstats"

TRAINING_SET_SQL = f"{_TRAINING} SELECT * FROM examples"

TRAIN_VAL_SPLIT_SQL = f"""{_TRAINING}
SELECT ticker, time,
       CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY ticker))
            THEN 'train' ELSE 'validation' END AS split
FROM examples {_W}"""

_NEWEST = f"""newest AS (
  SELECT s.*, m.feature_mean, m.feature_sd FROM series s JOIN forecast_models m USING (ticker)
  QUALIFY row_number() OVER (PARTITION BY s.ticker ORDER BY s.time DESC) = 1
)"""

SCALE_SERVING_INPUTS_SQL = f"""WITH {SERIES_CTE}, {_NEWEST}
SELECT ticker, time,
       [{", ".join(_z(c, f"feature_mean[{i + 1}]", f"feature_sd[{i + 1}]") for i, c in enumerate(_FEATURES))}] AS scaled
FROM newest"""

_AFFINE_STAT = [1, 1, 1, 1, 5, 6]

SCALE_SERVING_INPUTS_AFFINE_AS_WRITTEN_SQL = f"""WITH {SERIES_CTE}, {_NEWEST}
SELECT ticker, time,
       [{", ".join(f"{c} * feature_sd[{k}] + feature_mean[{k}]" for c, k in zip(_FEATURES, _AFFINE_STAT))}] AS scaled
FROM newest"""


def _size(name: str) -> str:
    return f"len(list_filter(map_entries(weights), lambda e: e.key = '{name}')[1].value)"


def _model_sizes() -> dict[str, int]:
    sizes = {}
    for layer, width in ((0, 6), (1, 100)):
        for suffix in ("", "_reverse"):
            sizes[f"lstm.weight_ih_l{layer}{suffix}"] = 200 * width
            sizes[f"lstm.weight_hh_l{layer}{suffix}"] = 200 * 50
            sizes[f"lstm.bias_ih_l{layer}{suffix}"] = 200
            sizes[f"lstm.bias_hh_l{layer}{suffix}"] = 200
    sizes["fc.weight"] = 300
    sizes["fc.bias"] = 3
    return sizes


LOAD_MODELS_SQL = f"""
SELECT ticker, CAST(list_sum(list_transform(map_values(weights), lambda x: len(x))) AS BIGINT) AS n_values,
       coalesce(len(map_keys(weights)) = 18 AND len(feature_mean) = 6 AND len(feature_sd) = 6
                AND len(target_mean) = 3 AND len(target_sd) = 3
                AND {" AND ".join(f"{_size(n)} = {v}" for n, v in _model_sizes().items())}, false) AS valid,
       trained_at
FROM forecast_models"""
