"""Extract stage: ledger rows and free-text broker confirmations to one normalized schema.

All matching runs JVM-side with ``rlike`` / ``regexp_extract``; a line is stripped once and tried
against the layouts in order, the first hit winning. Lines are numbered across feed files by adding
per-file offsets to each line's position. Only one row per file is ordered, in ranges, so no step orders all
lines and none takes all files in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokendesk.functions.parsing import is_blank, strip_ws
from tokendesk.operators.ordering import preceding_total
from tokendesk.sources.schemas import NORMALIZED_COLUMNS

LEDGER_SOURCE = "blockchain_ledger"
BROKER_SOURCE = "broker_statement"

# Directions that move tokens into the desk; every other direction (including null) is a sale.
INFLOW_DIRECTIONS = ("BUY", "TRANSFER_IN")

# Memo fields the normalized schema needs.
MEMO_FIELDS = ("wallet_from", "wallet_to", "chain", "settlement_ref")
MEMO_SCHEMA = ", ".join(f"{name} string" for name in MEMO_FIELDS)

TEMPLATE_CONFIDENCE = 0.97


@dataclass(frozen=True)
class Template:
    """A confirmation layout: an anchored Java regular expression and the group of each field."""

    pattern: str
    groups: dict[str, int]


# The three broker confirmation layouts. (?U) makes \d and \s Unicode-aware; ^ anchors at the
# start of the stripped line, and text after the last field is allowed.
TEMPLATES = (
    Template(
        r"(?U)^CONFIRM ([\p{L}\p{N}_\s]+): client (CL-\d+) (BUY|SELL) ([\d.]+) units ([\p{L}\p{N}_-]+) @ ([\d.]+) "
        r"USD settle ([\d-]+) ref#([\p{L}\p{N}_-]+)",
        {"broker": 1, "client_id": 2, "side": 3, "quantity": 4, "symbol": 5, "price_usd": 6,
         "settle_date": 7, "ref": 8},
    ),
    Template(
        r"(?U)^([\p{L}\p{N}_\s]+) TRADE CONF - ([\p{L}\p{N}_-]+) (BUY|SELL) qty=([\d.]+) px=([\d.]+) "
        r"settlement_date=([\d-]+) client_id=(CL-\d+) ref=([\p{L}\p{N}_-]+)",
        {"broker": 1, "symbol": 2, "side": 3, "quantity": 4, "price_usd": 5, "settle_date": 6,
         "client_id": 7, "ref": 8},
    ),
    Template(
        r"(?U)^Trade advice: (BUY|SELL) order for (CL-\d+), ([\p{L}\p{N}_-]+), quantity ([\d.]+), "
        r"price ([\d.]+), broker ([\p{L}\p{N}_\s]+), ref ([\p{L}\p{N}_-]+), settles ([\d-]+)",
        {"side": 1, "client_id": 2, "symbol": 3, "quantity": 4, "price_usd": 5, "broker": 6,
         "ref": 7, "settle_date": 8},
    ),
)

def _wider(template: Template) -> Template:
    pattern = template.pattern.replace(r"[\p{L}\p{N}_\s]", r"[\p{L}\p{N}_&\s]")
    return Template(pattern.replace("(BUY|SELL)", "([Bb][Uu][Yy]|[Ss][Ee][Ll][Ll])"), template.groups)


# The same layouts for a second try: '&' in the broker's name, and the side in any mix of cases.
WIDER_TEMPLATES = tuple(map(_wider, TEMPLATES))

EXTRACTED_FIELDS = ("broker", "client_id", "side", "quantity", "symbol", "price_usd",
                    "settle_date", "ref")


# ----------------------------------------------------------------------------- ledger


def parsed_memo(memo: Column) -> Column:
    return F.from_json(memo, MEMO_SCHEMA)


def is_whole_object(memo: Column) -> Column:
    """True if the text is one JSON object and nothing else.

    Spark's JSON functions stop at the end of the first value. Put inside an array and inside an object,
    whatever follows that value breaks the text or counts as a second item in one of the two.
    """
    items = F.json_array_length(F.concat(F.lit("["), memo, F.lit("]")))
    keys = F.json_object_keys(F.concat(F.lit('{"memo":'), memo, F.lit("}")))
    return F.coalesce((items == 1) & (F.size(keys) == 1) & F.json_object_keys(memo).isNotNull(), F.lit(False))


def _first_object(memo: Column) -> Column:
    """The text if nothing follows its first JSON object, else null; the object may still be broken.

    An object ends with a brace. If the only closing brace is the last character, nothing can follow the
    object, and most texts need not be parsed to know that.
    """
    closed = F.octet_length(F.substring_index(memo, "}", 1)) == F.octet_length(memo) - 1  # cheaper than counting characters
    return F.when(closed | is_whole_object(memo), memo)


def normalize_ledger(ledger: DataFrame) -> DataFrame:
    """Raw ledger rows to the normalized schema; one output row per input row, copies included.

    Values stay raw text. The side is BUY only for the exact inflow directions; the counterparty is
    the memo's external wallet (``wallet_from`` on a buy, else ``wallet_to``). The memo is parsed
    once per row (``json_tuple``); a memo that is not one JSON object gives nulls.
    """
    memo_cols = [f"_m_{name}" for name in MEMO_FIELDS]
    parsed = ledger.select(
        "event_id", "timestamp", "symbol", "direction", "quantity", "price_usd", "ingested_at",
        F.json_tuple(_first_object(F.col("memo_json")), *MEMO_FIELDS).alias(*memo_cols),
    )
    side = F.when(F.col("direction").isin(*INFLOW_DIRECTIONS), "BUY").otherwise("SELL")
    return parsed.select(
        F.lit(LEDGER_SOURCE).alias("source"),
        "event_id",
        "timestamp",
        "symbol",
        side.alias("side"),
        "quantity",
        "price_usd",
        F.lit(None).cast("string").alias("client_id"),
        F.when(F.col("direction").isin(*INFLOW_DIRECTIONS), F.col("_m_wallet_from"))
        .otherwise(F.col("_m_wallet_to")).alias("counterparty"),
        F.col("_m_chain").alias("chain_or_broker"),
        F.col("_m_settlement_ref").alias("settlement_ref"),
        F.lit(1.0).alias("extraction_confidence"),
        F.col("ingested_at").alias("received_at"),
    )


def memo_exceptions(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose memo is missing, not a JSON object, or lacks a needed field."""
    memo = parsed_memo(F.col("memo_json"))
    incomplete = F.lit(False)
    for name in MEMO_FIELDS:
        incomplete = incomplete | memo[name].isNull()
    problem = (
        F.when(F.col("memo_json").isNull(), "missing")
        .when(~is_whole_object(F.col("memo_json")), "unparseable")
        .when(incomplete, "incomplete")
    )
    return (
        ledger.select("event_id", problem.alias("problem"), "ingested_at", "memo_json")
        .where(F.col("problem").isNotNull())
    )


# ----------------------------------------------------------------------------- confirmations


def _layout(stripped: Column, templates=TEMPLATES) -> Column:
    expr = None
    for i, t in enumerate(templates, start=1):
        cond = stripped.rlike(t.pattern)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _field(stripped: Column, layout: Column, name: str, templates=TEMPLATES) -> Column:
    expr = None
    for i, t in enumerate(templates, start=1):
        value = F.regexp_extract(stripped, t.pattern, t.groups[name])
        expr = F.when(layout == i, value) if expr is None else expr.when(layout == i, value)
    return expr


def extract_confirmations(lines: DataFrame, templates=TEMPLATES,
                          confidence: float = TEMPLATE_CONFIDENCE) -> DataFrame:
    """Match every confirmation line against the layouts; one row per line.

    Output: feed_file, line_no, matched, layout, confidence and the captured text fields (null when
    unmatched); the broker has its outer white space removed. Input columns other than the line are
    carried through so later steps need not join back.
    """
    stripped = strip_ws(F.col("line"))
    staged = lines.withColumn("_stripped", stripped).withColumn(
        "layout", _layout(F.col("_stripped"), templates).cast("int")
    )
    fields = {
        name: _field(F.col("_stripped"), F.col("layout"), name, templates) for name in EXTRACTED_FIELDS
    }
    fields["broker"] = strip_ws(fields["broker"])
    extra = [c for c in lines.columns if c not in ("feed_file", "line_no")]
    return staged.select(
        "feed_file",
        "line_no",
        F.col("layout").isNotNull().alias("matched"),
        "layout",
        F.when(F.col("layout").isNotNull(), F.lit(confidence)).otherwise(F.lit(0.0)).alias("confidence"),
        *[fields[name].alias(name) for name in EXTRACTED_FIELDS],
        *extra,
    )


def extraction_exceptions(extracted: DataFrame) -> DataFrame:
    """Non-blank lines no layout matches, with the raw line as stored."""
    return extracted.where(~F.col("matched") & ~is_blank(F.col("line"))).select(
        "feed_file", "line_no", "line", "received_at"
    )


def file_offsets(files: DataFrame, order: tuple[str, ...] = ("feed_file",)) -> DataFrame:
    """``files(*order, rows)`` with ``_offset``: the number of lines of all files that sort before."""
    return preceding_total(files, list(order), "rows", "_offset").drop("rows")


def lines_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("feed_file").agg(F.count(F.lit(1)).alias("rows"))


def normalize_confirmations(lines: DataFrame, templates=TEMPLATES,
                            confidence: float = TEMPLATE_CONFIDENCE) -> DataFrame:
    """Matched confirmation lines as normalized transactions, ids numbered across files."""
    return normalize_extracted(extract_confirmations(lines, templates, confidence))


def normalize_extracted(extracted: DataFrame) -> DataFrame:
    """Normalized transactions from the output of :func:`extract_confirmations` (all lines)."""
    numbered = extracted.where("matched").join(file_offsets(lines_per_file(extracted)), "feed_file", "inner")
    return numbered.select(*transaction_columns(F.col("_offset")))


def recovered_transactions(retried: DataFrame, files: DataFrame) -> DataFrame:
    """Normalized transactions from exceptions that match now, under the ids of their own places.

    ``files`` holds the number of lines of every feed file (:func:`lines_per_file` of all lines).
    """
    matched = retried.where("matched").withColumn("side", F.upper("side"))
    return matched.join(file_offsets(files), "feed_file", "inner").select(*transaction_columns(F.col("_offset")))


def confirmation_id(offset: Column) -> Column:
    """The id of a line: its number over all files, given the lines of the files before."""
    return F.format_string("BRK%08d", F.col("line_no") + offset)


def transaction_columns(offset: Column) -> list[Column]:
    """The normalized schema from a matched line's fields."""
    return [
        F.lit(BROKER_SOURCE).alias("source"),
        confirmation_id(offset).alias("event_id"),
        F.col("settle_date").alias("timestamp"),
        *map(F.col, ("symbol", "side", "quantity", "price_usd", "client_id")),
        F.lit(None).cast("string").alias("counterparty"),
        F.col("broker").alias("chain_or_broker"),
        F.col("ref").alias("settlement_ref"),
        F.col("confidence").alias("extraction_confidence"),
        F.col("received_at"),
    ]


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Union normalized feeds by column name into the common column order."""
    out = None
    for df in frames:
        df = df.select(*NORMALIZED_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out


def extraction_report(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of extract-stage counts; total = blank + matched + unmatched."""
    return extraction_counts(extract_confirmations(lines), ledger)


def extraction_counts(extracted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Extract-stage counts from the matched lines and the ledger rows.

    Both inputs are reduced to three flags and counted in a single aggregate over their union, so
    the report costs one pass over each table and no join.
    """
    line_flags = extracted.select(
        F.lit(False).alias("_ledger"),
        is_blank(F.col("line")).alias("_blank"),
        F.col("matched").alias("_matched"),
    )
    ledger_flags = ledger.select(
        F.lit(True).alias("_ledger"), F.lit(False).alias("_blank"), F.lit(False).alias("_matched")
    )
    line = ~F.col("_ledger")
    counts = line_flags.unionByName(ledger_flags).agg(
        F.count_if(line).alias("total_lines"),
        F.count_if(line & F.col("_blank")).alias("blank_lines"),
        F.count_if(line & F.col("_matched")).alias("matched_lines"),
        F.count_if(line & ~F.col("_matched") & ~F.col("_blank")).alias("unmatched_lines"),
        F.count_if(F.col("_ledger")).alias("ledger_rows"),
    )
    attempted = F.col("matched_lines") + F.col("unmatched_lines")
    return counts.select(
        "total_lines",
        "blank_lines",
        "matched_lines",
        "unmatched_lines",
        "ledger_rows",
        (F.col("ledger_rows") + F.col("matched_lines")).alias("normalized_records"),
        F.bround(F.try_divide(F.col("matched_lines").cast("double"), attempted), 4).alias("match_rate"),
    )
