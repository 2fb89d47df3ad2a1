"""Find personal data in whole texts.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; these
always count.  Loose ones propose any run of digits and any long token besides,
which may overlap them.  Boosted trees learn from the proposals that the strict
rules confirm how such data is written and what stands before it, and add the
proposals that look alike: a mistyped card number, a credential after its name.

Everything runs as column expressions.  A text's gaps and matches give the spans:
a match begins after all gaps and matches before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.boosted import fit_trees

#: Possessive, so that they take time in proportion to the text.  A match starts where its
#: run of characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"[0-9](?:[\x20().-]{0,2}[0-9])++",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}
STRICT = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 24
NAMES_SECRET = r"(?i)(?:token|secret|password|passwd|api[_ -]?key)[\x20\x22':=]*$"

_FEATURES = ["n_chars", "n_digits", "n_letters", "n_dots", "n_spaces", "n_dashes", "n_brackets", "after_plus", "after_sign", "after_name", "after_space", "is_secret"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _count(characters: str) -> Column:
    return F.length("match") - F.length(F.translate("match", characters, ""))


def _confirmed() -> Column:
    """Whether a match of a strict pattern passes its check; for loose ones, whether it could have been one."""
    digits = _digits(F.col("match"))
    small = F.forall(F.split("match", r"\."), lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=.)", "").try_cast("decimal(38,0)") <= 255, F.lit(False)))
    card = F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    phone = F.length(digits).between(8, 15)
    is_ = lambda kind: F.col("kind") == list(PATTERNS).index(kind)
    return (
        F.when(is_("email"), True)
        .when(is_("ip"), small)
        .when(is_("card"), card)
        .when(is_("phone"), phone)
        .when(is_("number"), card | (phone & F.col("before").endswith("+")) | (F.col("match").rlike(r"^[0-9]+(?:\.[0-9]+){3}$") & small))
        .otherwise(F.col("before").rlike(NAMES_SECRET))
    )


def _match_of(kind: int):
    return lambda x: F.struct(F.lit(kind).alias("kind"), x["match"].alias("match"), F.length(x["gap"]).alias("gap"), F.right(x["gap"], F.lit(CONTEXT_CHARS)).alias("before"))


def candidates(texts: DataFrame) -> DataFrame:
    """Every match of every pattern, with its span in code points, what stands before it and whether it is confirmed.

    ``texts`` has ``doc_id`` and ``text``; each row gets a number of its own, ``row``.  Rows without a match appear once.
    """
    texts = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    hint = {"email": "@", "phone": "+"}
    found = []
    for kind, pattern in enumerate(PATTERNS.values()):
        name = list(PATTERNS)[kind]
        may_match = F.contains("text", F.lit(hint[name])) if name in hint else F.col("text").rlike("[A-Za-z0-9_-]{20}" if name == "secret" else "[0-9]")
        texts = texts.withColumn(f"_{name}", F.when(may_match, F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"), F.split("text", pattern, -1).alias("gap"))))
        found.append(F.coalesce(F.transform(f"_{name}", _match_of(kind)), F.array().cast("array<struct<kind:int,match:string,gap:int,before:string>>")))
    rows = texts.select("row", "doc_id", F.posexplode_outer(F.filter(F.concat(*found), lambda x: x["match"].isNotNull())).alias("place", "x")).select("row", "doc_id", "place", "x.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match")).withColumn("confirmed", _confirmed()).drop("place", "gap")


def _described(rows: DataFrame) -> DataFrame:
    digits = F.length(_digits(F.col("match")))
    return rows.withColumns(
        {
            "n_chars": F.length("match"),
            "n_digits": digits,
            "n_letters": F.length(F.regexp_replace("match", "[^A-Za-z]", "")),
            "n_dots": _count("."),
            "n_spaces": _count(" "),
            "n_dashes": _count("-"),
            "n_brackets": _count("()"),
            "after_plus": F.col("before").endswith("+"),
            "after_sign": F.col("before").rlike(r"[=:][\x20\x22']*$"),
            "after_name": F.col("before").rlike(NAMES_SECRET),
            "after_space": F.col("before").rlike(r"(?:^|\s)$"),
            "is_secret": F.col("kind") == list(PATTERNS).index("secret"),
        }
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` and ``strict``.

    Positions count code points; the end is exclusive.  Spans are ordered by kind as
    in ``PATTERNS``, then by position, and may overlap.  ``strict`` marks those of
    the strict patterns.  ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored.  A null text counts as empty.  Rows that repeat a ``doc_id`` give a row
    each.
    """
    rows = _described(candidates(docs)).checkpoint()
    strict = F.col("kind") < len(STRICT)
    trees = fit_trees(rows.where(~strict), _FEATURES, "confirmed", "match")
    chosen = F.when(strict, F.col("confirmed")).otherwise(F.col("score") >= trees.threshold)
    names = F.array(*map(F.lit, PATTERNS))
    spans = F.sort_array(F.collect_list(F.when(chosen, F.struct("kind", "start", "end"))))
    named = F.transform(spans, lambda x: F.struct(names[x["kind"]].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), (x["kind"] < len(STRICT)).alias("strict")))
    return trees.score(rows, "score").groupBy("row", "doc_id").agg(named.alias("spans")).drop("row")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span overwritten by its kind in brackets; overlapping spans leave one mark each.

    Works from the last span to the first, so that positions stay valid.
    """
    latest_first = F.reverse(F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))))
    start = F.struct(F.lit("").alias("done"), F.length(text).alias("left"))

    def step(state: Column, x: Column) -> Column:
        kept = F.when(x["end"] < state["left"], F.substring(text, x["end"] + 1, state["left"] - x["end"])).otherwise("")
        return F.struct(F.concat(F.lit("["), x["kind"], F.lit("]"), kept, state["done"]).alias("done"), F.least(x["start"].cast("int"), state["left"]).alias("left"))

    return F.aggregate(latest_first, start, step, lambda s: F.concat(F.substring(text, F.lit(1), s["left"]), s["done"]))
