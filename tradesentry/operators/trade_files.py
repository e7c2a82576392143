"""Checks and parsing of landed trade files.

Trade files land as delimited text. Every line is checked before anything
is written, and a file is accepted or rejected whole, as one database batch
insert would be. Files are taken in arrival order (``received_at``, then
``source_file``); a line's ``trade_id`` must not occur on another line of
its file, in any stored trade, or in an earlier *accepted* file.

That last rule chains files together: whether a file is accepted can
depend on whether an earlier file sharing a trade id was. It is resolved in
rounds of joins and aggregates instead of one file at a time, over the ids
that occur more than once only. In each round, per trade id, the earliest
file not rejected is found (partial aggregates, so a hot id is combined
map-side). Once no open file has an id with such an earlier file, all open
files are accepted. Until then an open file is rejected as soon as one of its
ids has an earlier accepted file, and accepted if none of its ids has an
earlier file that is not rejected. The earliest open file is always
decidable, so every round makes progress; chains of files sharing ids are
short in practice, and mostly no round is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesentry import schema
from tradesentry.functions.columns import reasons_array
from tradesentry.session import stored

# Text forms accepted for the numeric and time fields; \z, as $ also matches before a last line break.
QUANTITY_FORM = r"^-?[0-9]+\z"
AMOUNT_FORM = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
TIMESTAMP_FORM = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9](\.[0-9]{1,6})?)\z"

PRICE_LIMIT = 10**10
VALUE_LIMIT = 10**14
REQUIRED_TEXT = ("trade_id", "symbol", "trader_id", "trade_type", "quantity", "price", "timestamp")


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def _amount(c: str) -> Column:
    return F.expr(f"try_cast(`{c}` AS DECIMAL(38,2))")


def parse_timestamp(c: str = "timestamp") -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` to ``TIMESTAMP_NTZ``; null when not a real time."""
    return F.when(F.col(c).rlike(TIMESTAMP_FORM), F.expr(f"try_cast(`{c}` AS TIMESTAMP_NTZ)"))


def parsed_lines(drops: DataFrame) -> DataFrame:
    """Lines with typed fields (null where unparsable) and their own faults in ``reasons``.

    An empty ``trade_value`` is derived as price times quantity; a derived
    value too large for the column is a ``bad_value`` like a given one.
    Faults that need other lines (repeated ids) are added by ``decide_files``. Where
    ``drops`` marks records as ``broken``, that is their one fault.
    """
    c = F.col
    value_missing = ~_present("trade_value")
    typed = drops.select(
        *drops.columns,
        F.when(c("quantity").rlike(QUANTITY_FORM), F.expr("try_cast(quantity AS INT)")).alias("_quantity"),
        F.when(c("price").rlike(AMOUNT_FORM), _amount("price")).alias("_price"),
        F.when(c("trade_value").rlike(AMOUNT_FORM), _amount("trade_value")).alias("_given_value"),
        parse_timestamp().alias("_timestamp"),
    )
    derived = F.expr("try_cast(_price * CAST(_quantity AS DECIMAL(10,0)) AS DECIMAL(38,2))")
    typed = typed.withColumn("_value", F.when(value_missing, derived).otherwise(c("_given_value")))
    value_bad = F.when(
        value_missing,
        (F.abs(c("_price")) < F.lit(PRICE_LIMIT)) & c("_quantity").isNotNull()
        & (c("_value").isNull() | (F.abs(c("_value")) >= F.lit(VALUE_LIMIT))),
    ).otherwise(c("_given_value").isNull() | (F.abs(c("_given_value")) >= F.lit(VALUE_LIMIT)))
    reasons = reasons_array(
        (F.greatest(*[~_present(n) for n in REQUIRED_TEXT]), "missing_field"),
        (_present("trade_type") & ~c("trade_type").isin(*schema.SIDES), "bad_side"),
        (_present("quantity") & c("_quantity").isNull(), "bad_quantity"),
        (_present("price") & (c("_price").isNull() | (F.abs(c("_price")) >= F.lit(PRICE_LIMIT))), "bad_price"),
        (value_bad, "bad_value"),
        (_present("timestamp") & c("_timestamp").isNull(), "bad_timestamp"),
        (
            F.greatest(*[F.length(c(n)) > schema.ID_MAX_CHARS for n in ("trade_id", "symbol", "trader_id")]),
            "too_long",
        ),
    )
    if "broken" in drops.columns:
        reasons = F.when(c("broken"), F.array(F.lit("broken_record"))).otherwise(reasons)
    return typed.withColumn("reasons", reasons)


def _repeated_ids(lines: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Ids on more than one line or stored already: a row per file and id.

    ``_taken`` tells that the file repeats the id or that it is stored.
    """
    with_id = lines.where(_present("trade_id"))
    line_ids = with_id.select("trade_id")
    # Only stored ids that occur on a line matter: the lines' ids are few, so
    # the stored side is scanned and filtered, never shuffled whole.
    met = stored_ids.select("trade_id").join(line_ids, "trade_id", "left_semi")
    uses = line_ids.withColumn("_stored", F.lit(False)).unionByName(met.withColumn("_stored", F.lit(True)))
    repeated = uses.groupBy("trade_id").agg(F.count(F.lit(1)).alias("_uses"), F.max("_stored").alias("_stored"))
    return (
        with_id.join(repeated.where(F.col("_uses") > 1), "trade_id")
        .groupBy("source_file", "trade_id")
        .agg((F.max("_stored") | (F.count(F.lit(1)) > 1)).alias("_taken"))
    )


def file_decisions(lines: DataFrame, stored_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each file's ``status`` (accepted or rejected) and number of ``lines``, and the duplicate ids by file.

    ``lines`` are read several times, so they should be stored.
    """
    ids = stored(_repeated_ids(lines, stored_ids), "repeated_ids")
    faults = lines.select("source_file", "received_at", "line_no", (F.size("reasons") > 0).alias("_faulty")).unionByName(
        ids.where("_taken").select("source_file", F.col("_taken").alias("_faulty")), allowMissingColumns=True
    )
    files = faults.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"), F.max("_faulty").alias("_faulty"), F.count("line_no").alias("lines")
    )
    status = stored(
        files.select(
            "source_file",
            "lines",
            F.struct("received_at", "source_file").alias("_order"),
            F.when(F.col("_faulty"), F.lit("rejected")).otherwise(F.lit("open")).alias("status"),
        ),
        "file_status",
    )
    is_open, has_earlier = F.col("status") == "open", F.coalesce(F.col("_first") < F.col("_order"), F.lit(False))
    while True:
        held = ids.join(status, "source_file")
        firsts = held.groupBy("trade_id").agg(
            F.min(F.when(F.col("status") != "rejected", F.col("_order"))).alias("_first"),
            F.min(F.when(F.col("status") == "accepted", F.col("_order"))).alias("_first_accepted"),
        )
        held = stored(held.join(firsts, "trade_id"), "held_ids")
        if held.where(is_open & has_earlier).isEmpty():
            break
        # Each round decides at least the earliest open file.
        blocked = F.coalesce(F.col("_first_accepted") < F.col("_order"), F.lit(False))
        verdicts = held.where(is_open).groupBy("source_file").agg(
            F.when(F.max(blocked), F.lit("rejected")).when(~F.max(has_earlier), F.lit("accepted")).alias("_verdict")
        )
        decided = status.join(verdicts, "source_file", "left")
        status = stored(decided.withColumn("status", F.coalesce("_verdict", "status")).drop("_verdict"), "file_status")
    # Lines whose id is repeated in the file, stored already or also in an earlier accepted file.
    duplicates = held.where(F.col("_taken") | has_earlier).select("source_file", "trade_id", F.lit(True).alias("_duplicate"))
    files = status.select("source_file", "lines", F.when(is_open, F.lit("accepted")).otherwise(F.col("status")).alias("status"))
    return files, duplicates


def decided_lines(lines: DataFrame, files: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Every line with its file's ``status`` and all its ``reasons``, given the ``file_decisions``."""
    marked = lines.join(files.select("source_file", "status"), "source_file")
    marked = marked.join(duplicates, ["source_file", "trade_id"], "left")
    reasons = F.when(F.col("_duplicate"), F.array_union("reasons", F.array(F.lit("duplicate_id"))))
    return marked.withColumn("reasons", F.coalesce(reasons, F.col("reasons"))).drop("_duplicate")


def decide_files(lines: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Every line with its file's ``status`` (accepted or rejected) and all its ``reasons``.

    ``stored_ids`` holds the ``trade_id`` of every stored trade.
    """
    lines = stored(lines, "parsed_lines")
    return decided_lines(lines, *file_decisions(lines, stored_ids))


def file_violations(decided: DataFrame) -> DataFrame:
    """One row per faulty line and reason."""
    return decided.select(
        "source_file", "line_no", "trade_id", F.explode("reasons").alias("reason")
    )


def accepted_trades(decided: DataFrame) -> DataFrame:
    """Lines of accepted files in the trade schema, with ``trade_date``."""
    acc = decided.where(F.col("status") == "accepted")
    return acc.select(
        "source_file",
        "line_no",
        "trade_id",
        "symbol",
        "trader_id",
        "trade_type",
        F.col("_quantity").alias("quantity"),
        F.col("_price").cast(schema.PRICE).alias("price"),
        F.col("_value").cast(schema.MONEY).alias("trade_value"),
        F.col("_timestamp").alias("timestamp"),
        F.to_date("_timestamp").alias("trade_date"),
    )


def rejected_lines(decided: DataFrame) -> DataFrame:
    """All lines of rejected files as delivered, with their reasons (empty for clean lines)."""
    return decided.where(F.col("status") == "rejected").select(
        *[f.name for f in schema.TRADE_DROPS.fields], "reasons"
    )
