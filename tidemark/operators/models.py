"""Per-series models as Spark jobs: fit one model per key in parallel, persist the models as a
table, score feature rows and forecast recursively.

Fitting sorts rows by key and fits some series at a time, each from its daily feature rows
(bounded by its number of days, however many raw rows fed them). Models are rows of a
DataFrame (one per tree), so they are saved and reloaded as Parquet with their name, key and
training time. Scoring and forecasting ``cogroup`` the models with the rows they apply to.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.operators.features import FeatureSpec, spec_of
from tidemark.operators.trees import Ensemble, TreeParams, fit_boosted, fit_ensemble
from tidemark.session import ship_package, shuffle_partitions

MODEL_FIELDS = (
    "model_name string, learner string, trained_at timestamp, base double, scale double, "
    "best_rounds int, features array<string>, tree int, feature array<int>, threshold array<double>, "
    "left array<int>, right array<int>, value array<double>"
)
FIT_ERRORS = (ArithmeticError, ValueError, np.linalg.LinAlgError)
MODEL_COLUMNS = [f.split()[0] for f in MODEL_FIELDS.split(", ")]


def spread_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by key into many tasks before per-key model work.

    Feature rows are small, so adaptive execution would otherwise coalesce them into very few
    tasks although each group costs a model fit. An explicit partition count is kept as is, but only if it
    differs from that of earlier steps by the same keys: Spark drops a repartition that changes nothing.
    """
    ship_package(df.sparkSession)
    return df.repartition(shuffle_partitions(df.sparkSession) + 1, *keys)


#: Rows of the series that one call fits together. Short series then share the fixed cost of each step.
BATCH_ROWS = 20_000


def _by_series(frames: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[list[pd.DataFrame]]:
    """Whole series from frames sorted by key, in lists of about ``BATCH_ROWS`` rows."""
    done, held, size = [], [], 0
    for frame in frames:
        if frame.empty:
            continue
        values = [frame[k].to_numpy() for k in keys]
        cuts = [0, *(np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1).tolist(), len(frame)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and any(held[-1][k].iloc[-1] != v[a] for k, v in zip(keys, values)):
                done.append(pd.concat(held, ignore_index=True) if len(held) > 1 else held[0])
                size, held = size + len(done[-1]), []
                if size >= BATCH_ROWS:
                    yield done
                    done, size = [], 0
            held.append(frame.iloc[a:b])
    if held:
        done.append(pd.concat(held, ignore_index=True))
    if done:
        yield done


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    fields = {f.name: f for f in df.schema.fields}
    return ", ".join(f"{k} {fields[k].dataType.simpleString()}" for k in keys)


def _ensemble_rows(keyvals: dict, ens: Ensemble, p: TreeParams, features: Sequence[str], trained_at) -> list[dict]:
    rows = []
    for i, (feature, threshold, left, right, value) in enumerate(ens.trees):
        rows.append({
            **keyvals,
            "model_name": p.name, "learner": p.kind, "trained_at": trained_at,
            "base": ens.base, "scale": ens.scale, "best_rounds": ens.best_rounds,
            "features": list(features), "tree": i,
            "feature": feature, "threshold": threshold, "left": left, "right": right, "value": value,
        })
    return rows


def fit_tree_models(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    params: TreeParams,
    label: str = "y",
    order: str = "ds",
    min_rows: int = 8,
    validation_share: float | None = None,
    skip_failures: bool = False,
) -> DataFrame:
    """Fit one tree ensemble per key on its complete feature rows; returns the model table.

    With ``validation_share``, the last rows of each key (in ``order``) validate: boosting
    stops after ``params.patience`` rounds without improvement and keeps the best round.
    Keys with fewer than ``min_rows`` rows get no model. With ``skip_failures``, neither does a key
    whose fit fails; otherwise its error ends the job.
    """
    keys, features = list(keys), list(features)
    schema = f"{_key_schema(rows, keys)}, {MODEL_FIELDS}"
    columns = [*keys, *MODEL_COLUMNS]

    def one(X: np.ndarray, y: np.ndarray) -> Ensemble | None:
        try:
            if validation_share is None:
                return fit_ensemble(X, y, params)
            n_train = int(math.floor((1 - validation_share) * len(y)))
            return fit_ensemble(X[:n_train], y[:n_train], params, X[n_train:], y[n_train:])
        except FIT_ERRORS:
            if not skip_failures:
                raise
            return None

    def fit(sets: list[tuple[np.ndarray, np.ndarray]]) -> list[Ensemble | None]:
        if params.kind == "gbt" and validation_share is None:
            try:
                return fit_boosted(sets, params)
            except FIT_ERRORS:
                if not skip_failures:
                    raise
        return [one(X, y) for X, y in sets]

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _by_series(frames, keys):
            batch = [pdf for pdf in batch if len(pdf) >= min_rows]
            fitted = fit([(pdf[features].to_numpy(dtype="float64"), pdf[label].to_numpy(dtype="float64")) for pdf in batch]) if batch else []
            trained_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            for pdf, ens in zip(batch, fitted):
                if ens is not None:
                    yield pd.DataFrame(_ensemble_rows({k: pdf[k].iloc[0] for k in keys}, ens, params, features, trained_at), columns=columns)

    spread = spread_keys(rows.select(*keys, order, label, *features), keys)
    return spread.sortWithinPartitions(*keys, order).mapInPandas(task, schema)


def ensemble_from_rows(model_pdf: pd.DataFrame) -> Ensemble:
    """Rebuild a fitted ensemble from its model-table rows."""
    m = model_pdf.sort_values("tree")
    trees = [
        (np.asarray(r.feature, dtype=np.int32), np.asarray(r.threshold, dtype=np.float64),
         np.asarray(r.left, dtype=np.int32), np.asarray(r.right, dtype=np.int32),
         np.asarray(r.value, dtype=np.float64))
        for r in m.itertuples(index=False)
    ]
    first = m.iloc[0]
    return Ensemble(float(first["base"]), float(first["scale"]), trees, int(first["best_rounds"]))


def score_rows(rows: DataFrame, models: DataFrame, keys: Sequence[str], out: str = "prediction") -> DataFrame:
    """Add the model prediction to each feature row of a key with a model."""
    keys = list(keys)
    schema = StructType(rows.schema.fields + [StructType.fromDDL(f"{out} double").fields[0]])

    def score(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or mdf.empty:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        ens = ensemble_from_rows(mdf)
        X = pdf[list(mdf["features"].iloc[0])].fillna(0.0).to_numpy(dtype="float64")
        return pdf.assign(**{out: ens.predict(X)})

    return rows.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(score, schema)


def features_from_history(history: list, spec: FeatureSpec) -> list[float]:
    """The preset's features of the day after ``history``; missing inputs give a missing feature."""
    h = np.asarray([np.nan if v is None else v for v in history], dtype=np.float64)
    out = []
    for k in spec.lags:
        out.append(h[-k] if h.size >= k else np.nan)
    for w in spec.mean_windows:
        win = h[-w:]
        out.append(win.mean() if h.size >= w and np.isfinite(win).all() else np.nan)
    for w in spec.std_windows:
        win = h[-w:]
        out.append(win.std(ddof=1) if h.size >= w and np.isfinite(win).all() else np.nan)
    return out


def feature_matrix(values: np.ndarray, spec: FeatureSpec) -> np.ndarray:
    """The preset's features, in column order, of every day that has a full history before it in ``values``."""
    return feature_matrix_of_windows(np.lib.stride_tricks.sliding_window_view(values[:-1], spec.history_needed), spec)


def feature_matrix_of_windows(past: np.ndarray, spec: FeatureSpec) -> np.ndarray:
    """The preset's features of the day after each row of ``past``; missing values give missing features."""
    means = [past[:, -w:].mean(axis=1) for w in spec.mean_windows]
    return np.stack([*(past[:, -k] for k in spec.lags), *means, *(past[:, -w:].std(axis=1, ddof=1) for w in spec.std_windows)], axis=1)


def forecast_with_models(
    state: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    preset: str | FeatureSpec,
    horizon: int | str = 30,
) -> DataFrame:
    """Recursive forecast from ``history_state`` rows: each step's features come from the
    history extended by the earlier predictions (a missing feature counts as 0).

    ``horizon`` is a number of days, or the name of a per-key column of ``state``.
    Columns: keys, ds, step, forecast.
    """
    keys = list(keys)
    spec = spec_of(preset)
    schema = f"{_key_schema(state, keys)}, ds date, step int, forecast double"
    cols = [*keys, "ds", "step", "forecast"]

    def run(spdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if spdf.empty or mdf.empty:
            return pd.DataFrame(columns=cols)
        ens = ensemble_from_rows(mdf)
        out = []
        for r in spdf.itertuples(index=False):
            rd = r._asdict()
            h = list(rd["history"])
            steps = int(rd[horizon]) if isinstance(horizon, str) else int(horizon)
            for s in range(1, steps + 1):
                x = np.nan_to_num(np.asarray(features_from_history(h, spec)), nan=0.0)
                pred = ens.predict_one(x.tolist())
                h.append(pred)
                out.append({**{k: rd[k] for k in keys}, "ds": rd["last_ds"] + _dt.timedelta(days=s), "step": s, "forecast": pred})
        return pd.DataFrame(out, columns=cols)

    return spread_keys(state, keys).groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(run, schema)


def even_limits(values: np.ndarray, ranges: int) -> np.ndarray:
    """Limits that divide ``values`` into so many ranges of about equal size: midpoints between neighbouring values, one at least."""
    distinct, counts = np.unique(values, return_counts=True)
    between = distinct[:-1] + np.diff(distinct) / 2
    if len(between) >= ranges:
        below, aim = np.cumsum(counts)[:-1], len(values) * np.arange(1, ranges) / ranges
        at = np.clip(np.searchsorted(below, aim), 1, len(below) - 1)
        between = between[np.unique(at - (aim - below[at - 1] < below[at] - aim))]
    return np.unique(between) if len(between) else np.append(distinct, 0.0)[:1]


def saved_spark_trees(spark: SparkSession, folder: str, weights: Sequence[float], limits: Sequence[np.ndarray] | None = None) -> Ensemble:
    """The boosted trees of a Spark ML model saved in ``folder`` as flat arrays.

    If the model's features are numbers of ranges, ``limits`` has the ranges' limits, and the arrays apply to the values themselves.
    """
    nodes = spark.read.parquet(folder + "/data").select("treeID", "nodeData.*").toPandas()
    trees = []
    for (_, own), weight in zip(nodes.sort_values(["treeID", "id"]).groupby("treeID"), weights):
        splits = own["split"].tolist()
        limit = [s["leftCategoriesOrThreshold"][0] if len(s["leftCategoriesOrThreshold"]) else 0.0 for s in splits]
        if limits:
            # ranges up to the threshold's end below a limit, and these trees send smaller values left
            upper = [limits[s["featureIndex"]][int(x)] if s["featureIndex"] >= 0 else 0.0 for s, x in zip(splits, limit)]
        trees.append((
            np.array([s["featureIndex"] for s in splits], dtype=np.int32),
            np.array(upper) if limits else np.nextafter(limit, np.inf),  # Spark sends values equal to the threshold left, these trees right
            own["leftChild"].to_numpy(np.int32), own["rightChild"].to_numpy(np.int32), own["prediction"].to_numpy() * weight,
        ))
    return Ensemble(0.0, 1.0, trees, len(trees))


def advance(past: np.ndarray, model: Ensemble, spec: FeatureSpec, horizon: int) -> np.ndarray:
    """Recursive forecasts of ``horizon`` days after each row of ``past`` (its last days), all rows a day at a time.

    A missing feature counts as 0.
    """
    values = np.hstack([past, np.zeros((len(past), horizon))])
    for day in range(past.shape[1], values.shape[1]):
        features = feature_matrix_of_windows(values[:, day - spec.history_needed : day], spec)
        values[:, day] = model.predict(np.nan_to_num(features))
    return values[:, past.shape[1] :]


def forecast_pooled(state: DataFrame, model: Ensemble, keys: Sequence[str], preset: str | FeatureSpec, horizon: int = 30) -> DataFrame:
    """Recursive forecast of many keys by one model, from ``history_state`` rows: keys, ds, step, forecast."""
    ship_package(state.sparkSession)
    keys, spec = list(keys), spec_of(preset)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            past = np.full((len(rows), spec.history_needed), np.nan)
            for i, history in enumerate(rows["history"]):
                known = np.array(history, dtype=float)[-spec.history_needed :]
                past[i, spec.history_needed - len(known) :] = known
            found = advance(past, model, spec, horizon)
            for step in range(1, horizon + 1):
                yield rows[keys].assign(ds=[d + _dt.timedelta(days=step) for d in rows["last_ds"]], step=step, forecast=found[:, step - 1])

    return state.select(*keys, "last_ds", "history").mapInPandas(run, f"{_key_schema(state, keys)}, ds date, step int, forecast double")


def past_errors(series: DataFrame, keys: Sequence[str], preset: str, params: TreeParams, horizon: int = 30, fitted_share: float = 0.8) -> DataFrame:
    """How far forecasts of known days are off: keys, start (last day known), step, error (actual less forecast).

    ``series`` has keys, ds and y without nulls. One model per key, fitted on its first days
    (``fitted_share``), forecasts from each later day on, knowing all values up to that day. Keys whose first
    days are too few for a training row have no errors.
    """
    keys, spec = list(keys), spec_of(preset)

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _by_series(frames, keys):
            batch = [rows for rows in batch if int(fitted_share * len(rows)) > spec.history_needed]
            first = [rows["y"].to_numpy(float)[: int(fitted_share * len(rows))] for rows in batch]
            models = fit_boosted([(feature_matrix(y, spec), y[spec.history_needed :]) for y in first], params) if batch else []
            for rows, y, model in zip(batch, first, models):
                yield errors(rows, len(y), model)

    def errors(rows: pd.DataFrame, fitted: int, model: Ensemble) -> pd.DataFrame:
        y = rows["y"].to_numpy(float)
        # one row for each day from the last fitted one to the last but one of the series
        past = np.lib.stride_tricks.sliding_window_view(y[:-1], spec.history_needed)[fitted - spec.history_needed :]
        found = advance(past, model, spec, horizon)
        start, step = np.nonzero(np.arange(len(past))[:, None] + np.arange(horizon) + fitted < len(y))
        error = y[fitted + start + step] - found[start, step]
        return pd.DataFrame({**{k: rows[k].iloc[0] for k in keys}, "start": rows["ds"].to_numpy()[fitted - 1 + start], "step": step + 1, "error": error})

    schema = f"{_key_schema(series, keys)}, start date, step int, error double"
    return spread_keys(series.select(*keys, "ds", "y"), keys).sortWithinPartitions(*keys, "ds").mapInPandas(task, schema)


# Additive model: piecewise-linear trend plus weekly and yearly Fourier terms.
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
RIDGE = 1e-2


def _additive_design(t: np.ndarray, day: np.ndarray, cps: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in cps]
    for period, order in ((7.0, WEEKLY_ORDER), (365.25, YEARLY_ORDER)):
        for k in range(1, order + 1):
            ang = 2 * np.pi * k * day / period
            cols += [np.sin(ang), np.cos(ang)]
    return np.stack(cols, axis=1)


ADDITIVE_FIELDS = (
    "model_name string, trained_at timestamp, last_ds date, first_day double, last_day double, span double, scale double, "
    "change_points array<double>, coefficients array<double>"
)


def fit_additive_models(series: DataFrame, keys: Sequence[str], value: str = "y") -> DataFrame:
    """Fit trend + weekly + yearly seasonality per key by penalised least squares; one model row per key.

    Up to 25 trend change points sit evenly in the first 80% of the history; a ridge penalty
    (on everything but level and slope) keeps the fit stable. Keys with fewer than 2 non-null
    days get no model.
    """
    keys = list(keys)
    cols = [*keys, *[f.split()[0] for f in ADDITIVE_FIELDS.split(", ")]]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        obs = pdf[pdf[value].notna()].sort_values("ds")
        if len(obs) < 2:
            return pd.DataFrame(columns=cols)
        origin = pdf["ds"].min()
        last = pdf["ds"].max()
        day = np.asarray([(d - origin).days for d in obs["ds"]], dtype=np.float64)
        span = max(day.max() - day.min(), 1.0)
        t = (day - day.min()) / span
        y = obs[value].to_numpy(dtype=np.float64)
        scale = max(np.abs(y).max(), 1e-12)
        n_cp = min(CHANGEPOINTS, max(len(obs) - 2, 0))
        hist_t = t[: max(int(math.ceil(CHANGEPOINT_RANGE * len(t))), 1)]
        cps = np.quantile(hist_t, np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp > 0 else np.empty(0)
        A = _additive_design(t, day, cps)
        penalty = np.full(A.shape[1], math.sqrt(RIDGE))
        penalty[:2] = 0.0
        A_aug = np.vstack([A, np.diag(penalty)])
        b_aug = np.concatenate([y / scale, np.zeros(A.shape[1])])
        coef, *_ = np.linalg.lstsq(A_aug, b_aug, rcond=None)
        trained_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [*(pdf[k].iloc[0] for k in keys), "additive", trained_at, last, day.min(), float((last - origin).days), span, scale, cps, coef]
        return pd.DataFrame([row], columns=cols)

    return spread_keys(series.select(*keys, "ds", value), keys).groupBy(*keys).applyInPandas(fit, f"{_key_schema(series, keys)}, {ADDITIVE_FIELDS}")


def forecast_with_additive(models: DataFrame, keys: Sequence[str], horizon: int = 30) -> DataFrame:
    """The ``horizon`` days after each additive model's last day. Columns: keys, ds, step, forecast."""
    if not 1 <= horizon <= 365:
        raise ValueError("horizon must be between 1 and 365 days")
    keys = list(keys)
    steps = np.arange(1, horizon + 1)

    def forecast(batches):
        for batch in batches:
            for m in batch.to_dict("records"):
                day = m["last_day"] + steps
                design = _additive_design((day - m["first_day"]) / m["span"], day, np.asarray(m["change_points"], dtype=np.float64))
                yield pd.DataFrame({
                    **{k: [m[k]] * horizon for k in keys},
                    "ds": [m["last_ds"] + _dt.timedelta(days=int(s)) for s in steps],
                    "step": steps.astype("int32"),
                    "forecast": design @ np.asarray(m["coefficients"]) * m["scale"],
                })

    return models.mapInPandas(forecast, f"{_key_schema(models, keys)}, ds date, step int, forecast double")


def additive_forecast(series: DataFrame, keys: Sequence[str], horizon: int = 30, value: str = "y") -> DataFrame:
    """Fit an additive model per key and forecast the ``horizon`` days after its last day."""
    return forecast_with_additive(fit_additive_models(series, keys, value), keys, horizon)


class RidgeRegression:
    """Linear model with least squared error plus ``penalty`` times its squared slopes; the level is free."""

    def __init__(self, penalty: float = 1.0):
        self.penalty = penalty

    def fit(self, X: np.ndarray, y: np.ndarray) -> RidgeRegression:
        centre, level = X.mean(axis=0), y.mean()
        Xc = X - centre
        self.slopes = np.linalg.solve(Xc.T @ Xc + self.penalty * np.eye(X.shape[1]), Xc.T @ (y - level))
        self.level = level - centre @ self.slopes
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.level + X @ self.slopes


def forecast_with_supplied(
    series: DataFrame, keys: Sequence[str], make_model: Callable[[], object], preset: str | FeatureSpec = "minimal",
    horizon: int = 30, min_rows: int = 8,
) -> DataFrame:
    """Recursive forecast per key by a model of the caller's own. Columns: keys, ds, step, forecast.

    ``make_model`` returns a new object with ``fit(X, y)`` and ``predict(X)``, where the columns of X are
    the preset's features; it is sent to the executors. ``series`` holds a gap-free daily ``y``; days
    without a value may only come first. Keys with fewer than ``min_rows`` complete rows are left out.
    """
    keys = list(keys)
    spec = spec_of(preset)
    cols = [*keys, "ds", "step", "forecast"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf["y"].notna()].sort_values("ds")
        if len(pdf) - spec.history_needed < min_rows:
            return pd.DataFrame(columns=cols)
        history = pdf["y"].to_numpy(dtype=np.float64)
        model = make_model()
        model.fit(feature_matrix(history, spec), history[spec.history_needed :])
        recent, last = list(history[-spec.history_needed :]), pdf["ds"].iloc[-1]
        for _ in range(horizon):
            recent.append(float(np.ravel(model.predict(np.asarray([features_from_history(recent, spec)])))[0]))
        steps = range(1, horizon + 1)
        return pd.DataFrame({
            **{k: [pdf[k].iloc[0]] * horizon for k in keys},
            "ds": [last + _dt.timedelta(days=s) for s in steps], "step": list(steps), "forecast": recent[-horizon:],
        })

    schema = f"{_key_schema(series, keys)}, ds date, step int, forecast double"
    return spread_keys(series.select(*keys, "ds", "y"), keys).groupBy(*keys).applyInPandas(run, schema)
