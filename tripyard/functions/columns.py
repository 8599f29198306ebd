"""Scalar column expressions shared by the models, reports and stream decoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MONEY",
    "PAYMENT_DESCRIPTIONS",
    "base_id",
    "calendar_columns",
    "date_range_filter",
    "days_between",
    "from_epoch_millis",
    "growth_pct",
    "int_from_text",
    "decimal_from_text",
    "month_label",
    "ntz",
    "parse_timestamp",
    "payment_description",
    "prior_year_label",
    "quarter_label",
    "seconds_between",
    "source_month",
    "source_year",
    "split_item",
    "surrogate_key",
    "text_or_empty",
    "truncate_time",
]

# Money and distance are exact two-place decimals from staging onwards.
MONEY = "decimal(18,2)"

# Payment codes and their descriptions; any other code, or none, is EMPTY.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A zoneless timestamp literal, comparable with wall-clock trip columns."""
    return F.lit(text).cast("timestamp_ntz")


def date_range_filter(ts: str | Column, start: str, end: str) -> Column:
    """``to_date(ts) BETWEEN start AND end`` (both inclusive), written on the raw column.

    Comparing the timestamp itself, rather than its date, lets Parquet row-group
    statistics skip data.
    """
    c = _col(ts)
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (c.cast("timestamp_ntz") >= lo) & (c.cast("timestamp_ntz") < hi)


def payment_description(code: str | Column) -> Column:
    """Describe a raw payment code; unknown codes and null give ``EMPTY``."""
    c = _col(code)
    expr = None
    for k, text in PAYMENT_DESCRIPTIONS.items():
        expr = F.when(c == k, text) if expr is None else expr.when(c == k, text)
    return expr.otherwise("EMPTY")


def surrogate_key(*parts: str | Column, null_text: str = "_null_") -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; timestamps keep microseconds."""
    texts = []
    for p in parts:
        texts.append(F.coalesce(_col(p).cast("string"), F.lit(null_text)))
    return F.md5(F.concat_ws("-", *texts))


def timestamp_text(ts: str | Column) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def quarter_label(ts: str | Column) -> Column:
    """``2020/Q1`` style label of a timestamp's quarter."""
    c = _col(ts)
    return F.concat(F.year(c).cast("string"), F.lit("/Q"), F.quarter(c).cast("string"))


def prior_year_label(ts: str | Column) -> Column:
    """The quarter label one year earlier."""
    c = _col(ts)
    return F.concat((F.year(c) - 1).cast("string"), F.lit("/Q"), F.quarter(c).cast("string"))


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """Year, quarter, labels and month of a pickup time, as the facts carry them."""
    c = _col(ts)
    return {
        "pickup_year": F.year(c),
        "pickup_quarter": F.quarter(c),
        "pickup_year_qtr": quarter_label(c),
        "pickup_month": F.month(c),
        "previous_pickup_year_qtr": prior_year_label(c),
    }


def truncate_time(unit: str, ts: str | Column) -> Column:
    """Start of the hour, day or month, as a session-zone timestamp."""
    return F.date_trunc(unit, _col(ts).cast("timestamp"))


def month_label(ts: str | Column, sep: str = "-") -> Column:
    return F.date_format(_col(ts), f"yyyy{sep}MM")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start).cast("timestamp"), _col(end).cast("timestamp"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar-day difference between the dates of two timestamps."""
    return F.date_diff(F.to_date(_col(end)), F.to_date(_col(start)))


def parse_timestamp(text: str | Column, fmt: str = TIME_TEXT) -> Column:
    """Parse wall-clock text; null or unparsable text gives null."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds (possibly with a fraction, possibly as text) to a UTC timestamp,
    cut to the whole millisecond."""
    millis = decimal_from_text(c, "decimal(38,18)")
    return F.timestamp_millis(F.floor(millis).cast("bigint"))


def decimal_from_text(c: str | Column, dtype: str = MONEY) -> Column:
    """Loose numeric text (``1.0``, ``1.4e0``, ``" 3 "``) to a decimal; bad text gives null."""
    return F.trim(_col(c).cast("string")).try_cast(dtype)


def float_from_text(c: str | Column) -> Column:
    """Plain or exponent notation to a float; other text, such as ``1.5d``, gives null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("float"))


def int_from_text(c: str | Column, dtype: str = "int") -> Column:
    """Integer through its decimal value, so ``"1.0"`` gives 1 and ``"x"`` gives null."""
    return F.round(decimal_from_text(c, "decimal(38,6)"), 0).try_cast(dtype)


def split_item(c: str | Column, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) item of ``c`` split on a literal separator; null when absent."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    return F.get(F.split(_col(c), pattern), i)


def text_or_empty(c: str | Column) -> Column:
    """Text of a value, with null written as the empty string so positions never shift."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def source_month(source_file: str | Column) -> Column:
    """The ``yyyy-MM`` in a monthly file name such as ``yellow_tripdata_2021-01.parquet``."""
    return F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})", 1)


def source_year(source_file: str | Column) -> Column:
    return F.regexp_extract(_col(source_file), r"(\d{4})-\d{2}", 1).cast("int")


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous * 100`` as a double; null when previous is null or 0."""
    cur, prev = _col(current), _col(previous)
    return F.when(prev != 0, (cur - prev).cast("double") / prev.cast("double") * 100.0)


def base_id(base_num: str | Column) -> Column:
    """Short id of a dispatching base number such as ``B02884`` -> ``s/b44``.

    Drop the first character; the rest must be ASCII digits, read as n.  The prefix is
    ``s/`` when n is a multiple of 7, else ``a/`` when a multiple of 3, else ``e/``;
    then n in lower-case hexadecimal, at least three digits.  Invalid input gives null.
    """
    rest = F.substring(_col(base_num), 2, 1 << 30)
    digits = F.when(rest.rlike(r"^[0-9]+\z"), F.regexp_replace(rest, "^0+(?=[0-9])", ""))
    short = digits.try_cast("bigint")
    left = F.when(short.isNotNull(), short % 21).otherwise(_remainder(digits, 21))
    prefix = F.when(left % 7 == 0, "s/").when(left % 3 == 0, "a/").otherwise("e/")
    written = F.lower(F.when(short.isNotNull(), F.hex(short)).otherwise(_long_hex(digits)))
    padded = F.when(F.length(written) < 3, F.lpad(written, 3, "0")).otherwise(written)
    return F.when(digits.isNotNull(), F.concat(prefix, padded))


def _parts(digits: Column) -> Column:
    """A decimal number as an array of nine-digit numbers, the highest first."""
    filled = F.lpad(digits, (F.ceil(F.length(digits) / 9) * 9).cast("int"), F.lit("0"))
    return F.transform(F.sequence(F.lit(1), F.length(filled), F.lit(9)), lambda i: F.substring(filled, i, F.lit(9)).cast("bigint"))


def _remainder(digits: Column, divisor: int) -> Column:
    return F.aggregate(_parts(digits), F.lit(0).cast("bigint"), lambda left, part: (left * 1_000_000_000 + part) % divisor)


def _long_hex(digits: Column) -> Column:
    """Hexadecimal of a decimal number of any length.

    The number is held as words of 28 bits, the lowest first.  Each part multiplies them by a
    billion and adds itself, with a carry from word to word.
    """
    words = F.array_repeat(F.lit(0).cast("bigint"), (F.length(digits) / 8 + 2).cast("int"))

    def take_in(number: Column, part: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("done"), part.alias("carry"))

        def step(state: Column, word: Column) -> Column:
            total = word * 1_000_000_000 + state["carry"]
            return F.struct(F.array_append(state["done"], total.bitwiseAND((1 << 28) - 1)).alias("done"), F.shiftright(total, 28).alias("carry"))

        return F.aggregate(number, start, step, lambda state: state["done"])

    number = F.aggregate(_parts(digits), words, take_in)
    return F.regexp_replace(F.array_join(F.transform(F.reverse(number), lambda w: F.lpad(F.hex(w), 7, "0")), ""), "^0+(?=.)", "")
