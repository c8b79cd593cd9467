"""Find personal data in texts: patterns propose spans, validators and nearby words decide.

Everything runs as built-in expressions. Spark's pattern functions return
matches but not where they are, so positions come from cutting the text at the
same pattern: the lengths of the pieces and of the matches add up to them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text import text_of

# Characters before and after a match in which context words are looked for.
CONTEXT_CHARS = 40
ACCEPTED = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def luhn_valid(digits: Column) -> Column:
    """Whether a non-empty string of digits passes the Luhn check of payment cards."""

    def weighed(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(_characters(F.reverse(digits)), weighed), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def iban_valid(match: Column) -> Column:
    """Whether an account number leaves remainder 1 when divided by 97 (letters count 10 to 35)."""
    account = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    values = F.transform(_characters(turned), lambda c: F.conv(c, 36, 10).cast("int"))
    left = F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(account).between(15, 34) & (left == 1)


def _ip_valid(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
    return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` is a regular expression, ``hint`` a cheap one that every text
    with an accepted match satisfies. A match that fails ``valid`` is dropped. The rest
    score ``score``, and ``context_score`` more if one of ``context`` is near.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float = ACCEPTED
    context: Sequence[str] = ()
    context_score: float = 0.4


# Possessive quantifiers and the look-behinds keep long runs of letters or digits from being read again and again.
# \G lets an address start right where the last one ended.
EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
             lambda m: F.lit(True), context=("mail", "contact", "write"))
IP = Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]", _ip_valid, context=("ip", "host", "server", "address"))
CARD = Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]",
            lambda m: F.when(F.length(_digits(m)).between(13, 19), luhn_valid(_digits(m))).otherwise(False),
            context=("card", "visa", "credit", "pay"))
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15),
             context=("phone", "call", "tel", "mobile"))
IBAN = Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", iban_valid,
            context=("iban", "account", "bank"))
# Without a country code or a checksum, only the words around them tell these from other numbers.
LOCAL_PHONE = Kind("local_phone", r"(?<![0-9+] ?)(?<![0-9(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
                   r"[0-9]{3}[\x20.-][0-9]{4}", lambda m: F.lit(True), 0.2, ("phone", "call", "tel", "mobile", "fax"))
SOCIAL_SECURITY = Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
                       lambda m: ~F.regexp_like(m, F.lit("^(000|666|9)|-00-|-0000$")), 0.2, ("ssn", "social security"))

ACCESS_KEY = Kind("access_key", r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}+(?![A-Za-z0-9])", "A[KS]IA[A-Z0-9]{16}", lambda m: F.lit(True))
# Any long run of letters and digits may be a password or token, or the name of a file.
SECRET = Kind("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", "(?i)token|secret|passw|credential|bearer|key",
              lambda m: F.regexp_like(m, F.lit("[0-9]")) & F.regexp_like(m, F.lit("[A-Za-z]")), 0.2,
              ("token", "secret", "password", "passwd", "credential", "bearer", "api[ _-]?key", "access[ _-]?key", "private[ _-]?key"))

BASE_KINDS = (EMAIL, IP, CARD, PHONE)
ALL_KINDS = (*BASE_KINDS, IBAN, LOCAL_PHONE, SOCIAL_SECURITY, ACCESS_KEY, SECRET)

_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
# Matches are read in blocks of so many, as each step of an aggregate copies what was gathered before.
BLOCK = 256


def spans_of(text: Column, kind: Kind) -> Column:
    """The accepted spans of one kind, in order; ``end`` is exclusive and both count code points."""
    pieces = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    steps = F.zip_with(pieces, matches, lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    steps = F.zip_with(steps, F.slice(pieces, F.lit(2), F.size(pieces)),
                       lambda step, after: F.struct(step["before"].alias("before"), step["match"].alias("match"), after.alias("after")))

    def score(step: Column) -> Column:
        if not kind.context:
            return F.lit(kind.score)
        near = F.lower(F.concat_ws(" ", F.substring(step["before"], -CONTEXT_CHARS, CONTEXT_CHARS),
                                   F.substring(step["after"], 1, CONTEXT_CHARS)))
        named = F.regexp_like(near, F.lit(r"(?<![a-z])(?:" + "|".join(kind.context) + ")"))
        return F.lit(kind.score) + F.when(named, kind.context_score).otherwise(0.0)

    def size(step: Column) -> Column:
        return F.length(step["before"]) + F.coalesce(F.length(step["match"]), F.lit(0))

    def add(state: Column, step: Column) -> Column:
        start, end = state["at"] + F.length(step["before"]), state["at"] + size(step)
        found = F.array(F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score(step).alias("score")))
        accepted = F.when(step["match"].isNotNull(), kind.valid(step["match"]) & (score(step) >= ACCEPTED))
        return F.struct(end.alias("at"), F.when(accepted, F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    def spans(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), nothing.alias("found")), add)["found"]

    def in_blocks(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), lambda first: F.slice(steps, first, F.lit(BLOCK)))

    def placed(blocks: Column) -> Column:
        """Each block with the position at which it starts."""
        return _let(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda at, step: at + size(step))), lambda sizes: F.transform(
            blocks, lambda block, i: F.struct(block.alias("steps"), F.aggregate(F.slice(sizes, F.lit(1), i), F.lit(0), lambda a, b: a + b).alias("at"))))

    nothing = F.array().cast(_SPANS)
    found = F.flatten(F.transform(_let(_let(steps, in_blocks), placed), lambda block: spans(block["steps"], block["at"])))
    return F.when(F.regexp_like(text, F.lit(kind.hint)), found).otherwise(nothing)


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: Sequence[Kind] = ALL_KINDS, name: str = "personal_data") -> DataFrame:
    """Add ``name``: an array of spans (kind, start, end, score), by kind as listed and then by start.

    Matches of one kind do not overlap; those of different kinds may. Null and
    empty texts get an empty array. A column called ``name`` is replaced.
    """
    text = text_of(text_col)
    return docs.withColumn(name, reduce(F.concat, [spans_of(text, kind) for kind in kinds]))
