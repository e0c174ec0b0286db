"""Payment slips (DAS), their municipal details and the bank payments against them.

Slip headers carry epoch-nanosecond timestamps; payments carry ``yyyyMMdd``
dates and integer cents as text.  Amounts derived from cents are exact
``decimal(18,2)`` values, never binary floats.

Scale notes: every report is a semi-, anti- or equi-join on the slip number
followed by algebraic aggregates, so Spark combines map-side and the shuffle
carries one partial row per slip and task.  The side that may repeat a slip very
often is joined to stored or distinct slip numbers, so that it can be split.  The town filter compares codes as
integers (``'0427'`` matches ``427``); that expression cannot reach the
Parquet scan, which is why the detail table is filtered once and reused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import compact_date, from_cents, from_nanos, integer_or_null, nanos_to_date
from civicdata.operators.frames import code_equals, payment_summary
from civicdata.sources.lake import read_parquet_tree, read_partitioned
from civicdata.sources.sinks import write_periods

DEFAULT_TOWN = "6291"
DEFAULT_AS_OF = dt.date(2025, 8, 1)
SLIP_COLUMNS = ["NumDas", "Cnpj", "DtgGeracao", "Dtvenc", "Dtvalcalc", "Vltotal"]


def _distinct_slips(slips: DataFrame) -> DataFrame:
    # Slip rows equal in NumDas are exact copies, so the distinct rows are one per
    # slip; a whole-row distinct plans as a hash aggregate.
    return slips.distinct()


def municipal_slip_details(details: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """Detail rows whose town code equals ``town`` as integers; every occurrence kept."""
    return details.filter(code_equals("cod_munic", town))


def municipal_slips(slips: DataFrame, details: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """Distinct slip headers with at least one detail row in the town."""
    scope = municipal_slip_details(details, town).select("NumDas").distinct()
    return _distinct_slips(slips.join(scope, "NumDas", "left_semi")).select(*SLIP_COLUMNS)


def slips_with_payments(slips: DataFrame, periods: DataFrame, payments: DataFrame) -> DataFrame:
    """Slips named by ``periods`` (``NumDas``, ``PA`` and any more columns) with every payment.

    Unpaid slips keep null payment fields.  Paid and unpaid slips are found
    apart: an outer join could not split a slip that holds a large share of the
    payments.
    """
    heads = runtime.cut_lineage(_distinct_slips(slips).join(periods, "NumDas"), slips.sparkSession, "slips/local")
    pays = payments.select(
        F.col("numero_das").alias("NumDas"),
        compact_date("data_arrecadacao").alias("data_arrecadacao"),
        "codigo_banco",
        from_cents("valor_total_das").alias("Vlpago"),
        "numero_daf607")
    unpaid = heads.join(pays.select("NumDas").distinct(), "NumDas", "left_anti")
    more = [c for c in periods.columns if c not in ("NumDas", "PA")]
    return (pays.join(heads, "NumDas").unionByName(unpaid, allowMissingColumns=True)
            .select(*more, *SLIP_COLUMNS, "PA", "data_arrecadacao", "codigo_banco", "Vlpago", "numero_daf607"))


def slip_payment_reconciliation(slips: DataFrame, details: DataFrame, payments: DataFrame,
                                town: str = DEFAULT_TOWN) -> DataFrame:
    """Municipal slips with their periods and every payment; unpaid slips keep null payment fields."""
    return slips_with_payments(slips, municipal_slip_details(details, town).select("PA", "NumDas").distinct(), payments)


def slip_payment_summary(payments: DataFrame) -> DataFrame:
    """Per slip number with payments: first and last payment date, dated payments, total cents."""
    return payment_summary(payments, "numero_das", compact_date("data_arrecadacao"),
                           integer_or_null("valor_total_das"))


def slip_dates_decoded(slips: DataFrame) -> DataFrame:
    """Distinct slip headers with nanosecond timestamps as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    return slips.distinct().select(
        "NumDas", "Cnpj",
        from_nanos("DtgGeracao").alias("DtgGeracao"),
        from_nanos("Dtvenc").alias("Dtvenc"),
        from_nanos("Dtvalcalc").alias("Dtvalcalc"),
        "Vltotal")


def overdue_unpaid_slips(slips: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Slips due before ``as_of`` with no payment row at all, with days overdue at ``as_of``."""
    ref = F.lit(as_of)
    due = _distinct_slips(slips.select("NumDas", "Cnpj", "Dtvenc", "Vltotal")).select(
        "NumDas", "Cnpj", nanos_to_date("Dtvenc").alias("vencimento"), "Vltotal")
    unpaid = due.filter(F.col("vencimento") < ref) \
        .join(payments.select(F.col("numero_das").alias("NumDas")).distinct(), "NumDas", "left_anti")
    return unpaid.withColumn("dias_atraso", F.datediff(ref, F.col("vencimento")))


def late_payments(payments: DataFrame, slips: DataFrame) -> DataFrame:
    """Payments made after the slip's due date, with the delay in days; every occurrence kept."""
    due = _distinct_slips(slips.select("NumDas", "Dtvenc")).select(F.col("NumDas").alias("numero_das"),
                                        nanos_to_date("Dtvenc").alias("vencimento"))
    pays = payments.select("numero_das", compact_date("data_arrecadacao").alias("data_arrecadacao"),
                           from_cents("valor_total_das").alias("valor"), "codigo_banco", "numero_daf607")
    return (pays.join(due, "numero_das")
            .filter(F.col("data_arrecadacao") > F.col("vencimento"))
            .select("numero_das", "data_arrecadacao", "vencimento",
                    F.datediff("data_arrecadacao", "vencimento").alias("dias_atraso"),
                    "valor", "codigo_banco", "numero_daf607"))


def orphan_payments(payments: DataFrame, slips: DataFrame) -> DataFrame:
    """Payment rows naming no known slip; every occurrence kept, columns unchanged."""
    known = slips.select(F.col("NumDas").alias("numero_das"))
    return payments.join(known, "numero_das", "left_anti")


def slip_balance_check(slips: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare each slip's amount with what was paid: UNPAID, UNDERPAID, PAID or OVERPAID."""
    paid = payments.groupBy(F.col("numero_das").alias("NumDas")).agg(
        F.sum(from_cents("valor_total_das")).alias("_pago"), F.count(F.lit(1)).alias("_n"))
    heads = _distinct_slips(slips.select("NumDas", "Vltotal"))
    j = heads.join(paid, "NumDas", "left")
    pago = F.coalesce(F.col("_pago"), F.lit(0)).cast("decimal(18,2)")
    value = pago.cast("double")
    situacao = (F.when(F.col("_n").isNull(), "UNPAID")
                .when(value < F.col("Vltotal") - F.lit(tolerance), "UNDERPAID")
                .when(value > F.col("Vltotal") + F.lit(tolerance), "OVERPAID")
                .otherwise("PAID"))
    return j.select("NumDas", "Vltotal", pago.alias("pago"), situacao.alias("situacao"))


def payment_delay_profile(payments: DataFrame, slips: DataFrame) -> DataFrame:
    """Payment punctuality per month of the due date.

    For dated payments of known slips: ``pagamentos`` (payments), ``em_dia``
    (paid on or before the due date), ``atrasados`` (paid after it),
    ``atraso_medio`` (mean days late of the late ones, null when none) and
    ``atraso_max``.  Every payment row counts.
    """
    due = _distinct_slips(slips.select("NumDas", "Dtvenc")).select(F.col("NumDas").alias("numero_das"),
                                        nanos_to_date("Dtvenc").alias("vencimento"))
    pays = (payments.select("numero_das", compact_date("data_arrecadacao").alias("pago_em"))
            .filter(F.col("pago_em").isNotNull()).join(due, "numero_das"))
    delay = F.datediff("pago_em", "vencimento")
    late = F.when(delay > 0, delay)
    return (pays.groupBy(F.date_format("vencimento", "yyyy-MM").alias("mes_vencimento"))
            .agg(F.count(F.lit(1)).alias("pagamentos"),
                 F.count(F.when(delay <= 0, F.lit(1))).alias("em_dia"),
                 F.count(late).alias("atrasados"),
                 F.avg(late).alias("atraso_medio"),
                 F.max(late).alias("atraso_max")))


def payment_split(payments: DataFrame, details: DataFrame) -> DataFrame:
    """Every payment split over the towns on its slip in proportion to their lines, summed per town and month.

    ``cod_munic`` is ``''`` for lines of no town, and null for money that can't be
    split, as its slip has no lines or they add up to nothing.  So all money is
    in the result.  Payments are summed per slip and month, and lines per slip and
    town, before they meet.
    """
    exact = F.col("Valor").try_cast("decimal(28,6)")
    lines = details.distinct().groupBy(F.col("NumDas").alias("numero_das"), F.coalesce("cod_munic", F.lit("")).alias("cod_munic"))
    towns = runtime.cut_lineage(lines.agg(F.coalesce(F.sum(exact), F.lit(0)).alias("part")), details.sparkSession, "slips/towns")
    whole = towns.groupBy("numero_das").agg(F.sum("part").alias("whole")).filter("whole <> 0")
    shares = towns.join(whole, "numero_das").select(
        "numero_das", "cod_munic", (F.col("part").cast("double") / F.col("whole").cast("double")).alias("share"))
    paid = payments.groupBy("numero_das", F.date_format(compact_date("data_arrecadacao"), "yyyy-MM").alias("mes")).agg(
        F.coalesce(F.sum(from_cents("valor_total_das")), F.lit(0)).cast("double").alias("valor"))
    return paid.join(shares, "numero_das", "left").groupBy("cod_munic", "mes").agg(
        F.count("numero_das").alias("guias"), F.sum(F.col("valor") * F.coalesce("share", F.lit(1.0))).alias("valor"))


def promote_periods(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Promote waiting slip detail files to the ready area, one period at a time in one job.

    Reads every Parquet file under ``source`` with schemas merged by name,
    removes exact repeats (within a period, as ``PA`` is a column) and writes
    the result partitioned by ``PA``, replacing only the periods present in
    this input; other periods already in ``target`` stay.  Rerunning on the
    same input gives the same target.
    """
    df = read_parquet_tree(spark, source)
    write_periods(df.distinct(), target)
    return read_partitioned(spark, target, df.schema)


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def municipal_slip_details_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN,
                               out: str | None = None) -> DataFrame:
    out = out or runtime.new_dir(spark, f"municipal_slip_details/{town}")
    municipal_slip_details(runtime.load(spark, root, "das_detalhe"), town).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def municipal_slips_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN,
                        out: str | None = None) -> DataFrame:
    out = out or runtime.new_dir(spark, f"municipal_slips/{town}")
    municipal_slips(runtime.load(spark, root, "das_guia"), runtime.load(spark, root, "das_detalhe"), town) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def slip_payment_reconciliation_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN,
                                    out: str | None = None) -> DataFrame:
    out = out or runtime.new_dir(spark, f"slip_payment_reconciliation/{town}")
    slip_payment_reconciliation(runtime.load(spark, root, "das_guia"), runtime.load(spark, root, "das_detalhe"),
                                runtime.load(spark, root, "das_pagamento"), town) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def slip_payment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return slip_payment_summary(runtime.load(spark, root, "das_pagamento"))


def slip_dates_decoded_job(spark: SparkSession, root: str) -> DataFrame:
    return slip_dates_decoded(runtime.load(spark, root, "das_guia"))


def overdue_unpaid_slips_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return overdue_unpaid_slips(runtime.load(spark, root, "das_guia"), runtime.load(spark, root, "das_pagamento"),
                                as_of)


def late_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return late_payments(runtime.load(spark, root, "das_pagamento"), runtime.load(spark, root, "das_guia"))


def orphan_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_payments(runtime.load(spark, root, "das_pagamento"), runtime.load(spark, root, "das_guia"))


def payment_delay_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_delay_profile(runtime.load(spark, root, "das_pagamento"), runtime.load(spark, root, "das_guia"))


def slip_balance_check_job(spark: SparkSession, root: str) -> DataFrame:
    return slip_balance_check(runtime.load(spark, root, "das_guia"), runtime.load(spark, root, "das_pagamento"))


def payment_split_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_split(runtime.load(spark, root, "das_pagamento"), runtime.load(spark, root, "das_detalhe"))
