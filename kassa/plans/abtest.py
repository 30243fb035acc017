"""Promotion A/B test: cleaning, profiles, distribution summaries, tests and histograms.

The cleaned payments feed every statistic.  Arms are the exact labels
``control`` and ``test``; other spellings belong to neither arm.  Outlets are
a group key, never a driver-side loop: the per-outlet tests are the overall
plans with ``id_point`` added to the grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.distributions import normal_p
from kassa.functions.numeric import cents
from kassa.operators import stats
from kassa.operators.bootstrap import REDRAWS, redrawn_sums
from kassa.session import prepare, read_table
from kassa.sources.delimited import read_delimited

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id_client", T.LongType()),
        T.StructField("id_group", T.StringType()),
        T.StructField("id_point", T.LongType()),
        T.StructField("sum_pay", T.DoubleType()),
        T.StructField("months_reg", T.IntegerType()),
    ]
)

UPPER = 20000.0
EXCLUDED_OUTLETS = (1182, 1186, 1188, 1199)
TENURES = (3, 6, 9, 12, 13)
ARMS = stats.ARMS
# Quantile levels of the payment distribution summary.
LEVELS = [0.1, 0.25, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99, 0.995]


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with an arm, a payment and an outlet."""
    return df.dropna(subset=["id_group", "sum_pay", "id_point"])


def clean_ab_payments(df: DataFrame, upper: float = UPPER, excluded=EXCLUDED_OUTLETS) -> DataFrame:
    """Complete rows below ``upper`` outside the excluded outlets; columns unchanged."""
    return complete_rows(df).filter((F.col("sum_pay") < upper) & ~F.col("id_point").isin(*excluded))


def arm_summary(clean: DataFrame) -> DataFrame:
    """Payments and mean payment per outlet and arm label as stored."""
    return clean.groupBy("id_point", "id_group").agg(F.count("*").alias("payments"), F.avg("sum_pay").alias("mean_pay"))


def distribution_summary(df: DataFrame, levels: list[float] = LEVELS) -> DataFrame:
    """n, mean, sample variance and deviation, and exact quantiles of the complete rows' payments; none below 4 values."""
    rows = complete_rows(df)
    m = rows.agg(
        F.count("sum_pay").alias("n"),
        F.avg("sum_pay").alias("mean"),
        F.var_samp("sum_pay").alias("variance"),
        F.stddev_samp("sum_pay").alias("std"),
    )
    q = stats.exact_quantiles(rows, "sum_pay", levels).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_li", "value"))), lambda s: s["value"])
    )
    return m.withColumn("quantiles", q.scalar()).filter(F.col("n") >= 4)


def payment_quantiles_approx(clean: DataFrame, levels: list[float] = LEVELS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per arm label, within n / accuracy ranks, one row per (arm, level)."""
    q = clean.groupBy("id_group").agg(F.percentile_approx("sum_pay", levels, accuracy).alias("_q"))
    return q.select(
        "id_group",
        F.posexplode("_q").alias("_i", "value"),
    ).select("id_group", F.element_at(F.array(*[F.lit(float(p)) for p in levels]), F.col("_i") + 1).alias("level"), "value")


def t_test(clean: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance two-sided Student test, control against test."""
    t = stats.pooled_t(stats.arm_moments(clean, "sum_pay", "id_group"), alpha)
    return t.select(
        F.col("n1").alias("n_control"),
        F.col("n2").alias("n_test"),
        F.col("m1").alias("mean_control"),
        F.col("m2").alias("mean_test"),
        (F.col("m1") - F.col("m2")).alias("mean_diff"),
        "t_stat",
        "df",
        F.col("t_pvalue").alias("p_value"),
        F.col("t_significant").alias("significant"),
    )


def mann_whitney(clean: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney U test, control first."""
    u = stats.mann_whitney(clean, "sum_pay", "id_group", alpha=alpha)
    return u.select(
        F.col("n1").alias("n_control"),
        F.col("n2").alias("n_test"),
        "u1",
        "z",
        F.col("u_pvalue").alias("p_value"),
        F.col("u_significant").alias("significant"),
    )


def _and_overall(rows: DataFrame) -> DataFrame:
    """Every row once for its outlet and once for all outlets together, whose ``id_point`` is null."""
    points = F.explode(F.array("id_point", F.lit(None).cast("long")))
    return rows.select(points.alias("id_point"), *[c for c in rows.columns if c != "id_point"])


def _tests_by_outlet(rows: DataFrame, alpha: float) -> DataFrame:
    by = ["id_point"]
    t = stats.pooled_t(stats.arm_moments(rows, "sum_pay", "id_group", by), alpha)
    u = stats.mann_whitney(rows, "sum_pay", "id_group", by, alpha).select(*by, "u1", "u_pvalue", "u_significant")
    return stats.with_group(t, u, by, "left")


def stratified_tests(clean: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The t-test and Mann-Whitney test for every outlet."""
    return _tests_by_outlet(clean, alpha).select(
        "id_point", F.col("n1").alias("n_control"), F.col("n2").alias("n_test"), "t_stat", "t_pvalue", "u1", "u_pvalue"
    )


REPORT_COLUMNS = [
    "id_point",
    "n_control",
    "n_test",
    "mean_control",
    "mean_test",
    "t_stat",
    "t_pvalue",
    "t_significant",
    "u1",
    "u_pvalue",
    "u_significant",
]


def ab_report(df: DataFrame, upper: float = UPPER, excluded=EXCLUDED_OUTLETS, alpha: float = 0.05) -> DataFrame:
    """Verdicts overall (``id_point`` null) and per outlet."""
    rows = _and_overall(clean_ab_payments(df, upper, excluded))
    names = {"n1": "n_control", "n2": "n_test", "m1": "mean_control", "m2": "mean_test"}
    return _tests_by_outlet(rows, alpha).withColumnsRenamed(names).select(*REPORT_COLUMNS)


def promo_effect_interval(clean: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Mean payment of the test arm less that of control, with a 95 % interval, overall (``id_point`` null) and per outlet.

    Clients are redrawn, each with all their payments, as one client's payments
    are alike.  A payment without a client counts as a client of its own.
    """
    rows = clean.where(F.col("id_group").isin(*ARMS)).select("id_point", "id_group", "id_client", "months_reg", cents("sum_pay").alias("total"))
    known = rows.where("id_client is not null").groupBy("id_point", "id_group", "id_client").agg(F.count("*").alias("payments"), F.sum("total").alias("total"))
    # Equal payments without a client are told apart by a number.
    alone = rows.where("id_client is null").groupBy("id_point", "id_group", "months_reg", "total").agg(F.count("*").alias("n"))
    name = F.concat_ws("/", F.lit("unknown"), "id_point", F.coalesce(F.col("months_reg").cast("string"), F.lit("-")), "total")
    each = F.transform(F.sequence(F.lit(1), F.col("n").cast("int")), lambda i: F.concat_ws("/", name, i))
    alone = alone.select("id_point", "id_group", F.explode(each).alias("client"), F.lit(1).alias("payments"), "total")
    units = known.select("id_point", "id_group", F.col("id_client").cast("string").alias("client"), "payments", "total").unionByName(alone)

    def effects(sums: DataFrame, *by: str) -> DataFrame:
        """Difference of the arms' means, per outlet and over all."""
        outlets = sums.select("id_point", *by, "id_group", "payments", "total")
        overall = outlets.groupBy(*by, "id_group").agg(F.sum("payments").alias("payments"), F.sum("total").alias("total"))
        both = outlets.unionByName(overall.withColumn("id_point", F.lit(None).cast("long")))
        mean = lambda arm: F.sum(F.when(F.col("id_group") == arm, F.col("total"))) / F.sum(F.when(F.col("id_group") == arm, F.col("payments"))) / 100
        return both.groupBy("id_point", *by).agg((mean(ARMS[1]) - mean(ARMS[0])).alias("effect")).where("effect is not null")

    redrawn = effects(redrawn_sums(units, ["client", "id_group"], ["id_point", "id_group"], ["payments", "total"], redraws), "redraw")
    ends = redrawn.groupBy("id_point").agg(F.percentile("effect", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    counted = [F.count_distinct(F.when(F.col("id_group") == arm, F.col("client"))).alias(f"clients_{arm}") for arm in ARMS]
    overall = units.agg(*counted).withColumn("id_point", F.lit(None).cast("long"))
    clients = units.groupBy("id_point").agg(*counted).unionByName(overall)
    arms = units.groupBy("id_point", "id_group").agg(F.sum("payments").alias("payments"), F.sum("total").alias("total"))
    enough = F.least("clients_control", "clients_test") > 1
    same = lambda a, b: F.col(f"{a}.id_point").eqNullSafe(F.col(f"{b}.id_point"))
    return (
        effects(arms).alias("e")
        .join(clients.alias("c"), same("e", "c"))
        .join(ends.alias("i"), same("e", "i"), "left")
        .select("e.id_point", "clients_control", "clients_test", "effect", F.when(enough, F.col("ends")[0]).alias("lower"), F.when(enough, F.col("ends")[1]).alias("upper"))
    )


def pearson_tenure(clean: DataFrame) -> DataFrame:
    return stats.pearson(clean, "sum_pay", "months_reg")


def spearman_tenure(clean: DataFrame) -> DataFrame:
    return stats.spearman(clean, "sum_pay", "months_reg")


def _arms(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("id_group").isin(*ARMS))


def ab_sample_check(clean: DataFrame, control_share: float = 0.5) -> DataFrame:
    """Whether the arms can be compared: clients per arm and in both, uneven split, difference in tenure.

    One row for all outlets together (``id_point`` null) and one per outlet.
    Clients are first reduced to one row each, so no distinct count gathers them.
    """
    rows = _arms(clean)
    a, b = ARMS
    everywhere = rows.withColumn("id_point", F.lit(None).cast("long"))
    rows = rows.unionByName(everywhere)
    control, test = F.col("id_group") == a, F.col("id_group") == b
    clients = (
        rows.filter(F.col("id_client").isNotNull())
        .groupBy("id_point", "id_client")
        .agg(F.max(control).alias("c"), F.max(test).alias("t"))
        .groupBy(F.col("id_point").alias("p"))
        .agg(F.count_if("c").alias("n1"), F.count_if("t").alias("n2"), F.count_if(F.col("c") & F.col("t")).alias("both"))
    )
    tenure = F.col("months_reg").cast("double")
    moments = [f(F.when(arm, tenure)).alias(f"{name}{i}") for i, arm in ((1, control), (2, test)) for name, f in (("m", F.avg), ("v", F.var_samp))]
    t = rows.groupBy("id_point").agg(*moments).join(clients, F.col("id_point").eqNullSafe(F.col("p")), "left")
    n1, n2 = F.coalesce("n1", F.lit(0)), F.coalesce("n2", F.lit(0))
    planned1, planned2 = (n1 + n2) * control_share, (n1 + n2) * (1 - control_share)
    chi2 = F.try_divide(F.pow(n1 - planned1, 2), planned1) + F.try_divide(F.pow(n2 - planned2, 2), planned2)
    spread = F.col("v1") + F.col("v2")
    return t.select(
        "id_point",
        n1.alias("clients_control"),
        n2.alias("clients_test"),
        F.coalesce("both", F.lit(0)).alias("clients_in_both"),
        chi2.alias("chi2"),
        # With one degree of freedom, chi-square is the square of a standard normal.
        normal_p(F.sqrt(chi2)).alias("p_value"),
        F.when(spread > 0, (F.col("m1") - F.col("m2")) / F.sqrt(spread / 2)).alias("tenure_diff"),
    )


def payment_histogram(clean: DataFrame) -> DataFrame:
    return stats.histogram(_arms(clean), "sum_pay", ["id_group"])


def outlet_payment_histograms(clean: DataFrame) -> DataFrame:
    return stats.histogram(_arms(clean), "sum_pay", ["id_point", "id_group"])


def tenure_histogram(clean: DataFrame, tenures=TENURES) -> DataFrame:
    """Histogram of tenure per arm over all outlets (``id_point`` null) and per (outlet, arm)."""
    rows = _and_overall(_arms(clean).filter(F.col("months_reg").isin(*tenures)))
    return stats.histogram(rows, "months_reg", ["id_point", "id_group"])


def tenure_counts(clean: DataFrame) -> DataFrame:
    """Rows with a client id per month of tenure (rows, not distinct clients)."""
    return (
        clean.filter(F.col("months_reg").isNotNull())
        .groupBy("months_reg")
        .agg(F.count("id_client").alias("payments"))
    )


def mean_check_by_tenure(clean: DataFrame, tenures=TENURES) -> DataFrame:
    return (
        _arms(clean)
        .filter(F.col("months_reg").isin(*tenures))
        .groupBy("id_group", "id_point", "months_reg")
        .agg(F.count("*").alias("payments"), F.avg("sum_pay").alias("mean_pay"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type, null count (NaN counts as null) and non-null count of every column."""
    fields = df.schema.fields

    def missing(f: T.StructField):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("nulls"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select("_rows", F.explode(entries).alias("e")).select(
        "e.position", "e.column_name", "e.data_type", "e.nulls", (F.col("_rows") - F.col("e.nulls")).alias("non_nulls")
    )


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column, in one long pass."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in cols])).alias("e")
    ).select("e.column_name", "e.v")
    long = long.filter(~F.isnan("v") | F.col("v").isNull())
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    m = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    q = (
        stats.exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"])
        .groupBy("column_name")
        .pivot("_li", [0, 1, 2])
        .agg(F.first("value"))
        .select("column_name", F.col("0").alias("q25"), F.col("1").alias("q50"), F.col("2").alias("q75"))
    )
    return (
        F.broadcast(names)
        .join(m, "column_name", "left")
        .join(q, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def non_null_by_arm(df: DataFrame) -> DataFrame:
    """Non-null count of each column per stored arm label; rows without a label left out."""
    return (
        df.filter(F.col("id_group").isNotNull())
        .groupBy("id_group")
        .agg(*[F.count(c).alias(c) for c in ("id_client", "id_point", "sum_pay", "months_reg")])
    )


# Jobs -------------------------------------------------------------------------


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated payments export with its explicit schema."""
    return read_delimited(spark, path, PAYMENTS_SCHEMA, sep=";")


def ab_report_csv_job(spark: SparkSession, csv_path: str) -> DataFrame:
    return ab_report(read_payments_csv(spark, csv_path))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "ab_payments")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_ab_payments(_raw(spark, root))


def clean_ab_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def arm_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return arm_summary(_clean(spark, root))


def distribution_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return distribution_summary(_raw(spark, root))


def payment_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_quantiles_approx(_clean(spark, root))


def t_test_job(spark: SparkSession, root: str) -> DataFrame:
    return t_test(_clean(spark, root))


def mann_whitney_job(spark: SparkSession, root: str) -> DataFrame:
    return mann_whitney(_clean(spark, root))


def stratified_tests_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_tests(_clean(spark, root))


def pearson_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    return pearson_tenure(_clean(spark, root))


def spearman_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    return spearman_tenure(_clean(spark, root))


def payment_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_histogram(_clean(spark, root))


def outlet_payment_histograms_job(spark: SparkSession, root: str) -> DataFrame:
    return outlet_payment_histograms(_clean(spark, root))


def tenure_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return tenure_histogram(_clean(spark, root))


def tenure_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return tenure_counts(_clean(spark, root))


def mean_check_by_tenure_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_check_by_tenure(_clean(spark, root))


def null_profile_job(spark: SparkSession, root: str, table: str = "ab_payments") -> DataFrame:
    return null_profile(read_table(prepare(spark), root, table))


def describe_numeric_job(spark: SparkSession, root: str, table: str = "ab_payments") -> DataFrame:
    return describe_numeric(read_table(prepare(spark), root, table))


def non_null_by_arm_job(spark: SparkSession, root: str) -> DataFrame:
    return non_null_by_arm(_raw(spark, root))


def ab_sample_check_job(spark: SparkSession, root: str) -> DataFrame:
    return ab_sample_check(clean_ab_payments_job(spark, root))


def promo_effect_interval_job(spark: SparkSession, root: str) -> DataFrame:
    return promo_effect_interval(_clean(spark, root))
