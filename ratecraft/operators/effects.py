"""Additive bias models: a global mean plus shrunken per-key effects.

For keys ``k_1 .. k_m`` fitted in order on training rows ``T`` with penalty
``L >= 0``::

    mu      = mean rating over T
    b_j(v)  = sum over rows of T with k_j = v of (rating - mu - b_1 - ... - b_(j-1))
              / (n_v + L)
    pred    = mu + b_1(k_1) + ... + b_m(k_m)     (null when a key value is unseen)

A null key value is its own group and matches null.  The training rows are
summed up per key and pair of keys first (``key_statistics``).  Because a
residual sum is linear, stage ``j``'s sums follow from those pair counts and the
earlier (one-row-per-key) effect tables.  Only the pairs of movie and user,
nearly as many as the ratings, aren't summed up: the user stage joins the
movies' sums onto the rows.  Each effect table is materialised in the shared checkpoint
folder so the plan of stage ``j`` does not contain the plans of all earlier
stages.

A whole grid of penalties is fitted at once: every effect is an array with
one slot per penalty, and stage ``j`` computes one sum per slot in a single
aggregation.  Fitting and scoring a grid therefore costs the same number of
passes over the data as a single fit, instead of one pass per penalty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.session import materialize

#: Key columns of the five stages, in fitting order.
ITEM, USER, YEAR, RELEASE, GENRE = "movie_id", "user_id", "year_rated", "release_year", "genre"
ALL_KEYS = [ITEM, USER, YEAR, RELEASE, GENRE]

#: Penalties summed by one aggregation, which keeps each within the limits of
#: whole-stage code generation; a grid of any width is summed in such groups.
SLOT_GROUP = 90


def penalty_grid(stop: float, step: float = 0.25, start: float = 0.0) -> list[float]:
    """``start, start + step, ..., stop`` computed from integer steps (no drift)."""
    n = int(round((stop - start) / step))
    return [start + i * step for i in range(n + 1)]


def _check_penalties(penalties: Sequence[float]) -> list[float]:
    out = [float(p) for p in penalties]
    if not out:
        raise ValueError("at least one penalty is needed")
    if any(not 0 <= p < math.inf for p in out):
        raise ValueError("penalties must be finite and >= 0")
    return out


def _slot_groups(items: Sequence) -> list[Sequence]:
    """``items`` cut into runs of at most ``SLOT_GROUP``."""
    return [items[i:i + SLOT_GROUP] for i in range(0, len(items), SLOT_GROUP)]


def _double(value: float) -> str:
    """A SQL double literal of ``value`` (exact: ``repr`` round-trips)."""
    return f"{float(value)!r}D"


# Expressions with one term per penalty slot are written as SQL text and
# parsed once on the JVM: building them column by column from Python costs
# several round trips per slot, which dominated the run time of wide grids.


@dataclass
class EffectsModel:
    """A fitted model: ``mu`` and one effect table per key.

    ``stages[j]`` has columns ``_key{j}`` (the key value), ``_eff{j}``
    (array<double>, one slot per penalty) and ``_n{j}`` (training rows); the
    first also has ``_sum0``, its residual sum.
    """

    mu: float
    n_train: int
    keys: list[str]
    penalties: list[float]
    stages: list[DataFrame]

    def slot(self, penalty: float) -> int:
        return self.penalties.index(float(penalty))

    def at(self, penalties: Sequence[float]) -> EffectsModel:
        """The model at some of its penalties, with as many effects to a key value."""
        slots = [self.slot(p) for p in penalties]
        stages = [st.withColumn(f"_eff{j}", F.array(*[F.col(f"_eff{j}")[s] for s in slots]))
                  for j, st in enumerate(self.stages)]
        return replace(self, penalties=[self.penalties[s] for s in slots], stages=stages)

    def attach(self, rows: DataFrame, upto: int | None = None,
               keys: Sequence[str] | None = None) -> DataFrame:
        """Left-join effect tables to ``rows`` (null-safe keys): the first ``upto``, or of ``keys``."""
        out = rows
        for j in range(len(self.keys) if upto is None else upto):
            if keys is not None and self.keys[j] not in keys:
                continue
            stage = self.stages[j]
            out = out.join(stage, out[self.keys[j]].eqNullSafe(stage[f"_key{j}"]), "left")
        return out

    def prediction_sql(self, upto: int, slot: int) -> str:
        """SQL text of the prediction over rows that went through ``attach``.

        The first effect is a sum over a count plus penalty.  Rows that carry these two numbers
        to the join with the next key are far smaller than with an effect per penalty.
        """
        first = [f"_sum0 / (_n0 + {_double(self.penalties[slot])})"] if upto else []
        return " + ".join([_double(self.mu)] + first + [f"_eff{j}[{slot}]" for j in range(1, upto)])

    def missing_sql(self, upto: int) -> str:
        """SQL text: true when one of the first ``upto`` keys was unseen in training."""
        return " OR ".join(["false"] + [f"_n{j} IS NULL" for j in range(upto)])

    def prediction(self, upto: int, slot: int) -> Column:
        """Prediction column over rows that went through ``attach``."""
        return F.expr(self.prediction_sql(upto, slot))

    def missing(self, upto: int) -> Column:
        """True when one of the first ``upto`` keys of the row was unseen in training."""
        return F.expr(self.missing_sql(upto))

    def effects_table(self, j: int, slot: int = 0) -> DataFrame:
        """Stage ``j`` as ``(key, effect, n)`` for one penalty."""
        st = self.stages[j]
        return st.select(F.col(f"_key{j}").alias(self.keys[j]),
                         F.col(f"_eff{j}")[slot].alias("effect"),
                         F.col(f"_n{j}").alias("n"))


def grouping_number(keys: Sequence[str], chosen: Sequence[str]) -> int:
    """``grouping_id()`` of the grouping set ``chosen`` over the columns ``keys``.

    Bit ``len(keys) - 1 - i`` is set when ``keys[i]`` is not grouped.
    """
    return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in chosen)


def _wide_statistics(rows: DataFrame, keys: Sequence[str], rating: str, wide: str, times: Sequence[str],
                     sets: Sequence[Sequence[str]]) -> DataFrame:
    """The sets of ``key_statistics`` with the wide key.

    Rows come in no order of that key, so combining them while reading would hold nearly a group per row and
    set, and send them all.  Dealt by it, each row is sent once, and its sets are summed up where it arrives.
    """
    others = [k for k in keys if k != wide]
    chosen = F.array(*[F.struct(F.lit(grouping_number(keys, s)).cast("bigint").alias("_gid"), *[
        (F.col(k) if k in s else F.lit(None).cast(rows.schema[k].dataType)).alias(k) for k in others]) for s in sets])
    spread = rows.repartition(wide).select(wide, *times, F.col(rating).alias("_rating"), F.explode(chosen).alias("_set"))
    return spread.select(wide, *times, "_rating", "_set.*").groupBy(wide, "_gid", *others, *times).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_rating").alias("_sum"))


def key_statistics(rows: DataFrame, keys: Sequence[str], rating: str = "rating",
                   wide: str = USER, time: str | None = None, leave_out: Sequence[str] = ()) -> DataFrame:
    """Per key value and per pair of key values: row count and rating sum.

    Yields for every key ``k_j`` the sets ``(k_j, _n, _sum)`` and, for every
    earlier key ``k_i`` (``i < j``), the pair counts ``(k_i, k_j, _n)``;
    ``_gid`` tells the sets apart (a null key value stays its own group).  The
    result is materialised with one folder per grouping set, so each stage
    reads only the sets it uses.

    ``wide`` is the key with about as many values as there are rows to a movie.
    Rows are first summed up per value of all other keys, which leaves a
    small table, and the sets without the wide key are rolled up from that.
    Only sets with it need the rows themselves, which are dealt by it once.
    ``time`` names a further column by which every set is divided, ``leave_out``
    a pair of keys whose counts aren't needed.
    """
    keys, times = list(keys), [time] if time else []
    sets = [[k] for k in keys] + [[keys[i], keys[j]] for j in range(len(keys)) for i in range(j)
                                  if {keys[i], keys[j]} != set(leave_out)]

    def grouped(table: DataFrame, chosen: list[list[str]], n: Column, total: Column) -> DataFrame:
        return table.groupingSets([s + times for s in chosen], *keys, *times).agg(
            F.shiftright(F.grouping_id(), len(times)).alias("_gid"), n.cast("bigint").alias("_n"), total.alias("_sum"))

    parts = []
    narrow = [k for k in keys if k != wide]
    if narrow:
        base = rows.groupBy(*narrow, *times).agg(F.count(F.lit(1)).alias("_n"), F.sum(rating).alias("_sum"))
        if wide in keys:
            base = base.withColumn(wide, F.lit(None).cast(rows.schema[wide].dataType))
        parts.append(grouped(base, [s for s in sets if wide not in s], F.sum("_n"), F.sum("_sum")))
    if wide in keys:
        parts.append(_wide_statistics(rows, keys, rating, wide, times, [s for s in sets if wide in s]))
    return materialize(reduce(DataFrame.unionByName, parts), "key-statistics", partition_by=["_gid"])


def _earlier_effects(model: EffectsModel, table: DataFrame, rows: DataFrame, unsummed: Sequence[str],
                     j: int) -> tuple[DataFrame, Callable[[int], str]]:
    """What earlier stages explain of each value ``_v`` of key ``j``: rows to sum up, and the SQL term per slot.

    The pair of keys ``unsummed`` is missing in ``table`` and taken from the training rows.
    """
    def pairs(i: int) -> DataFrame:
        both = [model.keys[i], model.keys[j]]
        counts = (rows.withColumn("_n", F.lit(1)) if both == unsummed
                  else table.where(F.col("_gid") == grouping_number(model.keys, both)))
        pair = counts.select(F.col(both[0]).alias("_u"), F.col(both[1]).alias("_v"), F.col("_n").alias("_c"))
        stage = model.stages[i]
        return pair.join(stage, pair["_u"].eqNullSafe(stage[f"_key{i}"]), "left")

    if j == 1:
        # A first effect is a sum over a count plus penalty.  These pairs can be as many as the rows, so they
        # are dealt by key as they are, and spread into one term per penalty only where they are summed.
        narrow = pairs(0).select("_v", "_c", F.col("_sum0").alias("_s"), F.col("_n0").alias("_m")).repartition("_v")
        return narrow, lambda s: f"_c * _s / (_m + {_double(model.penalties[s])})"
    spread = [pairs(i).select("_v", "_c", F.col(f"_eff{i}").alias("_e")) for i in range(j)]
    return reduce(DataFrame.unionByName, spread), lambda s: f"_c * _e[{s}]"


def fit_effects(train: DataFrame, keys: Sequence[str], penalties: Sequence[float] = (0.0,),
                rating: str = "rating") -> EffectsModel:
    """Fit the ordered additive model for every penalty of the grid at once.

    The training rows are read by ``key_statistics``, and once more for the
    second effect if one of the first two keys is the user.  Stage ``j``'s
    residual sum for key value ``v`` and penalty slot ``s`` is::

        sum_v(rating) - n_v * mu - sum over i < j, u of c_ij(u, v) * b_i(u)[s]

    where ``c_ij(u, v)`` counts training rows with ``k_i = u`` and ``k_j = v``.
    That is the row-by-row residual sum regrouped, so every stage works on
    pair tables and earlier (one-row-per-key) effect tables.  Users and movies
    make nearly as many pairs as there are ratings, so counting these would
    only send all of them once more.
    """
    penalties = _check_penalties(penalties)
    keys = list(keys)
    rows = train.select(*dict.fromkeys(keys + [rating]))
    if not keys:
        stats = rows.agg(F.avg(rating).alias("mu"), F.count(F.lit(1)).alias("n")).first()
        if not stats["n"]:
            raise ValueError("no training rows")
        return EffectsModel(mu=float(stats["mu"]), n_train=int(stats["n"]), keys=keys,
                            penalties=penalties, stages=[])
    unsummed = keys[:2] if len(keys) > 1 and USER in keys[:2] else []
    table = key_statistics(rows, keys, rating, leave_out=unsummed)
    gid = F.col("_gid")
    totals = table.where(gid == grouping_number(keys, keys[:1])).agg(
        F.sum("_sum").alias("s"), F.sum("_n").alias("n")).first()
    if not totals["n"]:
        raise ValueError("no training rows")
    mu = float(totals["s"]) / int(totals["n"])
    model = EffectsModel(mu=mu, n_train=int(totals["n"]), keys=keys, penalties=penalties,
                         stages=[])
    for j, key in enumerate(keys):
        single = table.where(gid == grouping_number(keys, [key])).select(
            F.col(key).alias("_v"), "_n", (F.col("_sum") - F.col("_n") * F.lit(mu)).alias("_s"))
        if j == 0:
            sums = ["_s"] * len(penalties)
            grouped = single
        else:
            grouped = single
            earlier, term = _earlier_effects(model, table, rows, unsummed, j)
            for slots in _slot_groups(range(len(penalties))):
                explained = earlier.groupBy(F.col("_v").alias("_w")).agg(*[
                    F.expr(f"sum({term(s)}) AS _p{s}") for s in slots])
                grouped = grouped.join(explained, F.col("_v").eqNullSafe(F.col("_w")),
                                       "left").drop("_w")
            sums = [f"(_s - coalesce(_p{s}, 0D))" for s in range(len(penalties))]
        effect = F.expr("array(" + ", ".join(
            f"{sums[s]} / (_n + {_double(p)})" for s, p in enumerate(penalties)) + ")")
        stage = grouped.select(F.col("_v").alias(f"_key{j}"), effect.alias(f"_eff{j}"),
                               F.col("_n").alias(f"_n{j}"), *([F.col("_s").alias("_sum0")] if j == 0 else []))
        model.stages.append(materialize(stage, f"effects-{key}"))
    return model


def score_effects(model: EffectsModel, test: DataFrame, cases: Sequence[tuple[int, int]],
                  rating: str = "rating") -> DataFrame:
    """Hold-out error of several (number of stages, penalty slot) cases.

    Each group of ``SLOT_GROUP`` cases takes one pass over the rows.

    Returns one row per case: ``stages``, ``penalty``, ``n``, ``n_missing``
    and ``rmse``; ``rmse`` is null when some row could not be predicted.
    """
    groups = [_score_group(model, test, group, rating)
              for group in _slot_groups(list(dict.fromkeys(cases)))]
    return reduce(DataFrame.unionByName, groups)


def _score_group(model: EffectsModel, test: DataFrame, cases: Sequence[tuple[int, int]],
                 rating: str) -> DataFrame:
    upto = max(m for m, _ in cases)
    keys = model.keys[:upto]
    rows = model.attach(test.select(*dict.fromkeys(keys + [rating])), upto=upto)
    prefixes = sorted({m for m, _ in cases})
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.expr(f"sum(CASE WHEN {model.missing_sql(m)} THEN 1 ELSE 0 END) AS miss{m}")
             for m in prefixes]
    aggs += [F.expr(f"sum(pow({model.prediction_sql(m, s)} - `{rating}`, 2)) AS sse{m}_{s}")
             for m, s in cases]
    totals = rows.agg(*aggs)
    per_case = F.expr("array(" + ", ".join(
        f"named_struct('stages', {m}, 'penalty', {_double(model.penalties[s])}, "
        f"'n_missing', miss{m}, 'sse', sse{m}_{s})" for m, s in cases) + ")")
    out = totals.select("n", F.explode(per_case).alias("c")).select("c.*", "n")
    rmse = F.when((F.col("n_missing") == 0) & (F.col("n") > 0),
                  F.sqrt(F.col("sse") / F.col("n")))
    return out.select("stages", "penalty", F.col("n").cast("bigint").alias("n"),
                      F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
                      rmse.alias("rmse"))


def predict_effects(model: EffectsModel, rows: DataFrame, penalty: float,
                    carry: Sequence[str]) -> DataFrame:
    """One prediction per row of ``rows`` (null when a key is unseen)."""
    model, slot, upto = model.at([penalty]), 0, len(model.keys)
    joined = model.attach(rows.select(*dict.fromkeys(list(carry) + model.keys)), upto=upto)
    return joined.select(*carry, model.prediction(upto, slot).alias("prediction"))


def rmse(df: DataFrame, prediction: str = "prediction", target: str = "rating") -> DataFrame:
    """``n``, ``n_missing`` (null predictions or targets) and RMSE, null when any is missing."""
    err = F.col(prediction) - F.col(target)
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(err.isNull(), 1).otherwise(0)).alias("n_missing"),
                 F.sum(err * err).alias("sse"))
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
        F.when((F.col("n_missing") == 0) & (F.col("n") > 0),
               F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"))


def sweep_effects(train: DataFrame, test: DataFrame, keys: Sequence[str],
                  penalties: Sequence[float], rating: str = "rating") -> DataFrame:
    """Error curve ``(penalty, rmse)`` of the model refitted at every penalty."""
    model = fit_effects(train, keys, penalties, rating)
    cases = [(len(model.keys), s) for s in range(len(model.penalties))]
    return score_effects(model, test, cases, rating).select("penalty", "rmse")


def residual_sums(train: DataFrame, key: str, mu: float, rating: str = "rating") -> DataFrame:
    """Per key: ``residual_sum`` of ``rating - mu`` and ``n`` rows, reusable for any penalty."""
    return train.groupBy(key).agg(F.sum(F.col(rating) - F.lit(mu)).alias("residual_sum"),
                                  F.count(F.lit(1)).alias("n"))


def shrunken_means(sums: DataFrame, key: str, penalty: float) -> DataFrame:
    """``residual_sum / (n + penalty)`` per key; penalty 0 gives plain residual means."""
    penalty = _check_penalties([penalty])[0]
    return sums.select(key, (F.col("residual_sum") / (F.col("n") + F.lit(penalty))).alias("effect"),
                       "n")


def sweep_single_key(train: DataFrame, test: DataFrame, key: str, penalties: Sequence[float],
                     rating: str = "rating") -> DataFrame:
    """Error curve of a one-key model without refitting per penalty.

    With ``e = rating - mu`` each test key reduces to ``n``, ``s = sum e`` and
    ``q = sum e^2``; its squared error at effect ``b`` is ``q - 2 b s + n b^2``,
    so the grid multiplies keys rather than rows.
    """
    penalties = _check_penalties(penalties)
    mu = train.agg(F.avg(rating)).first()[0]
    tr = residual_sums(train, key, mu, rating).select(
        F.col(key).alias("_k"), F.col("residual_sum").alias("_s"), F.col("n").alias("_n"))
    e = F.col(rating) - F.lit(mu)
    te = test.groupBy(key).agg(F.count(F.lit(1)).alias("nt"), F.sum(e).alias("st"),
                               F.sum(e * e).alias("qt"))
    joined = te.join(tr, te[key].eqNullSafe(tr["_k"]), "left")
    aggs = [F.sum("nt").alias("n"),
            F.sum(F.when(F.col("_n").isNull(), F.col("nt")).otherwise(0)).alias("n_missing")]
    for s, p in enumerate(penalties):
        b = f"(_s / (_n + {_double(p)}))"
        aggs.append(F.expr(f"sum(qt - 2 * {b} * st + nt * {b} * {b}) AS sse{s}"))
    totals = joined.agg(*aggs)
    per = F.expr("array(" + ", ".join(
        f"named_struct('penalty', {_double(p)}, 'sse', sse{s})"
        for s, p in enumerate(penalties)) + ")")
    out = totals.select("n", "n_missing", F.explode(per).alias("c")).select("c.*", "n", "n_missing")
    return out.select("penalty", F.when((F.col("n_missing") == 0) & (F.col("n") > 0),
                                        F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"))


def best_penalty(curve: DataFrame) -> DataFrame:
    """The penalty with the smallest non-null rmse; ties go to the smallest penalty."""
    return curve.where(F.col("rmse").isNotNull()).orderBy("rmse", "penalty").limit(1)
