"""Find personal data in texts with column expressions only.

Regular expressions propose spans; checks on the digits confirm them (Luhn for
cards, the remainder by 97 for bank accounts, ranges for addresses); words nearby
raise or lower a span's score. All patterns read a text once: none can start again
inside a run that it has already refused. Nor does a match cost more the further
back it stands: surroundings are read from blocks of the text, and matches are taken
in short runs, because Spark copies what an aggregation over an array has gathered at each step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEARBY = 40
LEAST_SCORE = 0.5
BLOCK = 1024
RUN = 64
SPAN = "struct<start: long, rank: int, end: long, kind: string, score: double>"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Kind: pattern, a text that every match contains, score of a confirmed match, and nearby words that add 0.4.
KINDS: dict[str, tuple[str, str | None, float, str]] = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, "host|server|address|ip"),
    "card": (r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", None, 0.8, "card|visa|credit|pay"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|tel|call|mobile|fax"),
    "account": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", None, 0.8, "iban|account|bank"),
    "id_number": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, "ssn|social security|tax id"),
    "secret": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+", None, 0.3, "token|secret|passw|credential|api.?key|access.?key"),
}


def _remainder_97(match: Column) -> Column:
    """A bank account number's remainder: its head goes last, and letters count from A = 10."""
    plain = F.regexp_replace(match, " ", "")
    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def add(total: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(char == "", total).when(code < 65, (total * 10 + code - 48) % 97).otherwise((total * 100 + code - 55) % 97)

    return F.aggregate(chars, F.lit(0), add)


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "ip": match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "account": _remainder_97(match) == 1,
    }.get(kind, F.lit(True))


def _part(blocks: Column, start: Column, length: Column) -> Column:
    """So many characters of a text from one place on, read from the blocks that hold them."""
    first = F.floor(start / BLOCK)
    count = F.floor((start + length - 1) / BLOCK) - first + 1
    near = F.array_join(F.slice(blocks, (first + 1).cast("int"), count.cast("int")), "")
    return F.substr(near, (start - first * BLOCK + 1).cast("int"), length.cast("int"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times inside lambdas, computed once."""
    return F.transform(F.array(value), use)[0]


def _walk(
    text: Column,
    items: Column,
    kind: str,
    reach: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    step: Callable[[Column, Column, Column], tuple[Column, Column]],
) -> Column:
    """Go through items in order, knowing the place in the text, and collect what they yield.

    ``combine`` gives the next place from the last one and an item's ``reach``. ``step`` takes the
    text's blocks, the place and an item, and says whether the item yields something, and what.
    Each run of items first adds up its reach, so that all runs know where they begin.
    """
    zero, none = F.lit(0).cast("long"), F.expr(f"cast(array() as array<{kind}>)")

    def collect(runs: Column) -> Column:
        reaches = F.transform(runs, lambda run: F.aggregate(run, zero, lambda at, item: combine(at, reach(item))))
        starts = F.aggregate(reaches, F.array(zero), lambda found, n: F.concat(found, F.array(combine(F.element_at(found, -1), n))))
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return _with(F.struct(starts.alias("starts"), blocks.alias("blocks")), lambda known: F.flatten(F.transform(runs, lambda run, k: found_in(run, known["starts"][k], known["blocks"]))))

    def found_in(run: Column, start: Column, blocks: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            yields, value = step(blocks, state["at"], item)
            found = F.when(yields, F.concat(state["found"], F.array(value))).otherwise(state["found"])
            return F.struct(combine(state["at"], reach(item)).alias("at"), found.alias("found"))

        return F.aggregate(run, F.struct(start.alias("at"), none.alias("found")), add, lambda s: s["found"])

    def cut(whole: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole) - 1, F.lit(0)) / RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(whole, k * RUN + 1, RUN))

    return _with(_with(items, cut), collect)


def _kind_spans(text: Column, rank: int, kind: str) -> Column:
    """Confirmed spans of one kind: the text between matches gives their places."""
    pattern, mark, score, words = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))

    def step(blocks: Column, at: Column, part: Column) -> tuple[Column, Column]:
        match = part["match"]
        start = at + F.length(part["gap"])
        end = start + F.length(match)
        before = F.greatest(start - NEARBY, F.lit(0))
        around = F.lower(_part(blocks, before, end + NEARBY - before))
        points = F.lit(score) + F.when(around.rlike(rf"\b(?:{words})"), 0.4).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), F.least(points, F.lit(1.0)).alias("score"))
        return match.isNotNull() & _confirmed(kind, match), span

    def reach(part: Column) -> Column:
        return (F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))).cast("long")

    spans = _walk(text, parts, SPAN, reach, lambda at, n: at + n, step)
    likely = text.rlike(pattern) if mark is None else F.contains(text, F.lit(mark)) & text.rlike(pattern)
    return F.when(likely, F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def personal_spans(text: Column) -> Column:
    """All personal data in a text, by start: ``array<struct<start, rank, end, kind, score>>``.

    Places count characters from 0, ends are exclusive. Null texts have none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.array_sort(F.concat(*(_kind_spans(text, k, kind) for k, kind in enumerate(KINDS))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same documents with each span replaced by its kind, such as ``<email>``.

    Of overlapping spans the first is replaced, and what another has beyond it goes too.
    """
    text = F.col(text_column)

    def step(blocks: Column, at: Column, span: Column) -> tuple[Column, Column]:
        gap = _part(blocks, at, F.greatest(span["start"] - at, F.lit(0)))
        return span["start"] >= at, F.concat(gap, F.lit("<"), span["kind"], F.lit(">"))

    kept = F.array_join(_walk(text, F.col("__spans"), "string", lambda span: span["end"], F.greatest, step), "")
    rest = F.substr(text, (F.array_max(F.transform("__spans", lambda s: s["end"])) + 1).cast("int"))
    masked = F.concat(kept, rest)
    found = docs.withColumn("__spans", personal_spans(text))
    return found.withColumn(text_column, F.when(F.size("__spans") > 0, masked).otherwise(text)).select(*docs.columns)
