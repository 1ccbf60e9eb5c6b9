"""Format-preserving pseudonymization of PII using a keyed Feistel network.

Every position where a supported format matches is a candidate, even inside another match.
Candidates are validated first, and then the leftmost non-overlapping valid ones are selected.

Each selected value is encoded as a mixed-radix sequence of symbols. The network permutes the space
of these sequences, and the result is decoded into the value's original layout. A pseudonym is
therefore valid and the same length as the original, equal values get equal pseudonyms across
documents and layouts, and different values never collide. Only built-in Spark functions are used.

Anyone with the key can restore the original values. The key appears in query plans as a literal,
so treat plans and event logs as equally sensitive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepivot.functions.constants import typed_literal
from pagepivot.llm.expressions import interleave, let, part, scan_left
from pagepivot.operators.skew import unique_column_name

FEISTEL_ROUNDS = 10

FIRST_YEAR, YEARS = 1900, 200

# Scripts written without spaces between words: Thai, kana and Han.
_UNSPACED_BLOCKS = (
    (0xE00, 0xE7F),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x2FA1D),
)
_UNSPACED = "".join(f"{chr(first)}-{chr(last)}" for first, last in _UNSPACED_BLOCKS)
_UNSPACED_LETTER = rf"[{_UNSPACED}&&[\p{{L}}\p{{M}}]]"
_MAILBOX_CHARACTER = rf"[0-9._%+\-\p{{L}}\p{{M}}&&[^{_UNSPACED}]]"
_MAILBOX_SYMBOL = r"[\p{L}\p{M}0-9]"
_YEAR_PATTERN = r"(?:19|20)\d\d"


@dataclass(frozen=True)
class PiiFormat:
    """Rules for matching, validating, encoding and decoding one PII format.

    Attributes:
        kind: PII type name. Formats of the same kind share a permutation.
        pattern: Regex that matches a value.
        read: Encodes a value as an array of ``symbol`` and ``radix`` structs. Symbols with radix 1
            are preserved.
        write: Builds the replacement value from the original value and the new symbols.
        is_valid: Validation predicate that a value must satisfy.
        joiners: Separators that make a value part of a longer number if a digit is on their other
            side.
        not_before: Characters that must not follow a value.
        invalid_rows: Upper bound on the number of symbol sequences that decode to an invalid value.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull
    joiners: str = "."
    not_before: str = "A-Za-z0-9@"
    invalid_rows: int = 0

    @property
    def standing_alone(self) -> str:
        """The numeric pattern with lookarounds that reject matches inside a longer number."""
        joiner = f"[{self.joiners}]"
        return rf"(?<!\d{joiner})(?:{self.pattern})(?![{self.not_before}]|{joiner}\d)"


def _make_symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("long").alias("symbol"), F.lit(radix).cast("long").alias("radix")
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<long>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, "[0-9]"), digits.cast("array<string>"))


def _to_decimal_symbols(digits: Column, is_fixed: Callable[[Column], Column]) -> Column:
    return F.transform(
        digits,
        lambda digit, pos: _make_symbol(digit, F.when(is_fixed(pos), 1).otherwise(10)),
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            F.when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(digits), weight_digit)
    return (
        F.aggregate(terms, F.lit(0).cast("long"), lambda total, term: total + term) % 10
    )


def _build_card_format() -> PiiFormat:
    """Build the payment card format.

    The two-digit network prefix and the Luhn remainder of each four-digit group are preserved, so
    a pseudonym does not change the validity of any number that shares groups with it. No network
    issues cards starting with 20, so such a group is treated as a year.
    """

    def is_group_end(pos: Column, digits: Column) -> Column:
        return (F.size(digits) - pos) % 4 == 1

    def read(digits: Column) -> Column:
        zeroed = F.transform(
            digits, lambda n, pos: F.when(is_group_end(pos, digits), 0).otherwise(n)
        )
        return _to_decimal_symbols(
            zeroed, lambda pos: (pos < 2) | is_group_end(pos, digits)
        )

    def write(value: Column, symbols: Column) -> Column:
        def set_check_digit(digit: Column, pos: Column) -> Column:
            old, new = (
                _luhn_remainder(part(digits, F.greatest(pos - 3, F.lit(0)), pos + 1))
                for digits in (_extract_digits(value), symbols)
            )
            return F.when(is_group_end(pos, symbols), F.pmod(old - new, 10)).otherwise(
                digit
            )

        return _replace_digits(value, F.transform(symbols, set_check_digit))

    return PiiFormat(
        "card",
        r"[2-6]\d{12,18}|(?!20)[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
        lambda value: let(_extract_digits(value), read),
        write,
        lambda value: _luhn_remainder(_extract_digits(value)) == 0,
    )


def _build_north_american_phone_format() -> PiiFormat:
    """Build a phone format that permutes the ten national digits. Country code 1 is optional."""

    def read(value: Column) -> Column:
        return F.transform(
            F.slice(_extract_digits(value), -10, 10),
            lambda digit: _make_symbol(digit, 10),
        )

    def write(value: Column, symbols: Column) -> Column:
        country_code = part(
            _extract_digits(value), 0, F.size(_extract_digits(value)) - 10
        )
        return _replace_digits(value, F.concat(country_code, symbols))

    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
    return PiiFormat("phone", pattern, read, write, joiners=".-")


def _build_international_phone_format() -> PiiFormat:
    """Build the international phone format, which preserves the first two digits.

    A number ends at the first space after its typical length: ten digits for Denmark, Norway and
    Singapore, and eleven or a few more elsewhere.
    """
    typical_pattern = r"(?:4[57]|65)(?:[ .-]?\d){8}|[2-9](?:[ .-]?\d){10}"
    return PiiFormat(
        "phone",
        rf"\+(?:{typical_pattern})(?:[.-]?\d){{0,4}}|\+[2-9](?:[ .-]?\d){{7,9}}",
        lambda value: _to_decimal_symbols(_extract_digits(value), lambda pos: pos < 2),
        _replace_digits,
        joiners=".-",
    )


def _build_ssn_format() -> PiiFormat:
    """Build the SSN format: area 1 to 899 excluding 666, with a non-zero group and serial."""

    def is_valid(value: Column) -> Column:
        return value.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)")

    def read(value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[field] for field in range(3))
        area = area - F.when(area > 666, 2).otherwise(1)
        return F.array(
            _make_symbol(area, 898),
            _make_symbol(group - 1, 99),
            _make_symbol(serial - 1, 9_999),
        )

    def write(_: Column, symbols: Column) -> Column:
        area = symbols[0] + F.when(symbols[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)

    return PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", read, write, is_valid)


def _build_ip_address_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def get_lower_bound(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def encode_octet(octet: Column) -> Column:
        radix = F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
        return _make_symbol(octet - get_lower_bound(octet), radix)

    def write(value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            _extract_numbers(value),
            symbols,
            lambda old, new: get_lower_bound(old) + new,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    return PiiFormat(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        lambda value: F.transform(_extract_numbers(value), encode_octet),
        write,
        lambda value: (F.array_max(_extract_numbers(value)) < 256)
        & ~value.rlike(r"\b0\d"),
    )


def _build_date_format(
    pattern: str, get_layout: Callable[[Column], Column], joiners: str = "."
) -> PiiFormat:
    """Build a date format. ``get_layout`` gives the order of a value's ``yyyy``, ``MM`` and ``dd``.

    A trailing time is left unchanged. Days up to the 12th map to days up to the 12th, so a
    pseudonym is parsed with the same field order as the original.
    """
    placeholders = "yyyy", "MM", "dd"

    def extract_fields(value: Column) -> list[Column]:
        return [
            F.substr(value, F.instr(get_layout(value), name), F.lit(len(name)))
            for name in placeholders
        ]

    def get_min_day(value: Column) -> Column:
        return F.when(extract_fields(value)[2] > "12", 13).otherwise(1)

    def read(value: Column) -> Column:
        year, month, day = (field.cast("int") for field in extract_fields(value))
        num_days = F.when(day > 12, 31 - 12).otherwise(12)
        return F.array(
            _make_symbol(year - FIRST_YEAR, YEARS),
            _make_symbol((day - get_min_day(value)) * 12 + month - 1, num_days * 12),
        )

    def write(value: Column, symbols: Column) -> Column:
        year = symbols[0] + FIRST_YEAR
        month = symbols[1] % 12 + 1
        formatted = get_layout(value)
        day = F.floor(symbols[1] / 12) + get_min_day(value)
        for name, field in zip(placeholders, (year, month, day)):
            formatted = F.replace(
                formatted, F.lit(name), F.format_string("%02d", field)
            )
        return formatted

    def is_valid(value: Column) -> Column:
        return F.concat_ws("-", *extract_fields(value)).try_cast("date").isNotNull()

    return PiiFormat(
        "date", pattern, read, write, is_valid, joiners, "0-9@", (12 * 31 - 365) * YEARS
    )


def _infer_slash_date_layout(value: Column) -> Column:
    return F.when(F.left(value, F.lit(2)) > "12", "dd/MM/yyyy").otherwise("MM/dd/yyyy")


@cache
def _build_alphabets() -> list[dict]:
    """Return contiguous ranges of letters, marks or digits in one Unicode category, such as a to z.

    The Unicode version is pinned so that pseudonyms remain stable over time.
    """
    groups = groupby(
        range(0x30000), lambda code_point: ucd_3_2_0.category(chr(code_point))
    )
    alphabets = (
        list(group)
        for category, group in groups
        if category.startswith(("L", "M", "Nd"))
    )
    return [
        {"first": alphabet[0], "size": len(alphabet)}
        for alphabet in alphabets
        if len(alphabet) > 1
    ]


def _build_email_format() -> PiiFormat:
    """Build the email format. Local-part letters and digits are permuted within alphabet and case."""

    def extract_code_points(value: Column) -> Column:
        characters = F.regexp_extract_all(
            F.substring_index(value, "@", 1), F.lit(_MAILBOX_SYMBOL), 0
        )
        return F.transform(characters, lambda character: F.ascii(character))

    def encode_code_point(code_point: Column) -> Column:
        alphabets = typed_literal(
            _build_alphabets(), "array<struct<first: int, size: int>>"
        )
        alphabets = F.when(code_point < 128, F.slice(alphabets, 1, 3)).otherwise(
            alphabets
        )
        matching = F.filter(
            alphabets, lambda a: code_point.between(a.first, a.first + a["size"] - 1)
        )
        encoded = F.transform(
            matching, lambda a: _make_symbol(code_point - a.first, a["size"])
        )
        return F.coalesce(F.get(encoded, 0), _make_symbol(code_point, 1))

    def write(value: Column, symbols: Column) -> Column:
        def decode_symbol(old_code_point: Column, new_symbol: Column) -> Column:
            code_point = (
                old_code_point - encode_code_point(old_code_point).symbol + new_symbol
            )
            return F.decode(F.unhex(F.format_string("%08x", code_point)), "UTF-32")

        separators = F.split(F.substring_index(value, "@", 1), _MAILBOX_SYMBOL)
        local_part = interleave(
            separators, F.zip_with(extract_code_points(value), symbols, decode_symbol)
        )
        return F.concat(local_part, F.lit("@"), F.substring_index(value, "@", -1))

    spaced, unspaced = (
        f"(?<!{char_class}){char_class}++"
        for char_class in (_MAILBOX_CHARACTER, _UNSPACED_LETTER)
    )
    return PiiFormat(
        "email",
        rf"(?:{spaced}|{unspaced}\d{{0,4}}+)@[\p{{L}}0-9.-]+?\.\p{{L}}{{2}}",
        lambda value: F.transform(extract_code_points(value), encode_code_point),
        write,
        lambda value: F.size(extract_code_points(value)) > 0,
    )


EMAIL_FORMAT = _build_email_format()
NUMERIC_FORMATS = (
    _build_card_format(),
    _build_north_american_phone_format(),
    _build_international_phone_format(),
    _build_ssn_format(),
    _build_ip_address_format(),
    _build_date_format(rf"{_YEAR_PATTERN}-\d\d-\d\d", lambda _: F.lit("yyyy-MM-dd")),
    _build_date_format(rf"\d\d\.\d\d\.{_YEAR_PATTERN}", lambda _: F.lit("dd.MM.yyyy")),
    _build_date_format(
        rf"\d\d/\d\d/{_YEAR_PATTERN}", _infer_slash_date_layout, joiners="/"
    ),
)
PII_FORMATS = (EMAIL_FORMAT, *NUMERIC_FORMATS)

# Use a zero-width lookahead so that candidates can overlap.
_CANDIDATE_PATTERN = (
    f"(?=({EMAIL_FORMAT.pattern}|(?=[0-9+(])(?<![A-Za-z0-9])"
    f"(?:{'|'.join(fmt.standing_alone for fmt in NUMERIC_FORMATS)})))"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``pii_kinds``, listing the kind of each replacement.

    Replaces card numbers that pass the Luhn check, phone numbers, US Social Security numbers in
    issued ranges, IPv4 addresses, calendar dates from 1900 to 2099, and the local part of email
    addresses. Invalid values and all other text are left unchanged. As with any permutation, a
    value may map to itself, with probability 1/N for a format with N possible values.

    An invalid candidate does not suppress an overlapping value; if two valid candidates overlap,
    the earlier is selected. Both endpoints of a range are replaced. Slash-separated dates are
    parsed month-first unless the first field exceeds 12.

    Text of any length is processed in full. Null and empty texts are unchanged and get an empty
    ``pii_kinds``. Duplicate rows get identical results, and an existing ``pii_kinds`` column is
    overwritten.
    """
    return _rewrite_pii(docs, key, range(FEISTEL_ROUNDS), 1)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    The result can be wrong only where a value shared digits with an invalid candidate of another
    layout.
    """
    return _rewrite_pii(docs, key, range(FEISTEL_ROUNDS)[::-1], -1)


def _rewrite_pii(
    docs: DataFrame, key: str, rounds: Sequence[int], direction: int
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")

    def make_pseudonym(candidate: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return _dispatch_by_format(candidate.number, build_expr)

        def permute(value: Column) -> Column:
            secret = F.concat_ws("|", F.lit(key), candidate.kind)
            encoded = dispatch(lambda fmt: fmt.read(value))
            symbols = let(
                encoded,
                lambda encoded: _apply_feistel(encoded, secret, rounds, direction),
            )
            return let(
                symbols,
                lambda new_symbols: dispatch(lambda fmt: fmt.write(value, new_symbols)),
            )

        def validate(value: Column) -> Column:
            is_valid = dispatch(lambda fmt: fmt.is_valid(value))
            return F.struct(value.alias("value"), is_valid.alias("ok"))

        def cycle_walk(state: Column, _: Column) -> Column:
            return F.when(state.ok, state).otherwise(
                let(permute(state.value), validate)
            )

        # Cycle walking: reapply the network until the result is valid. No invalid sequence is
        # visited twice, which bounds the number of steps.
        steps = dispatch(lambda fmt: F.sequence(F.lit(0), F.lit(fmt.invalid_rows)))
        initial_state = F.struct(
            candidate.value.alias("value"), F.lit(False).alias("ok")
        )
        return F.aggregate(steps, initial_state, cycle_walk).value

    text = F.col("text")
    temp_col = unique_column_name(docs, "replacements")
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 1)
    )
    segments = let(
        matches,
        lambda values: F.when(
            F.size(values) > 0, _substitute_pseudonyms(text, values, make_pseudonym)
        ),
    )
    return (
        docs.withColumn(temp_col, segments)
        .withColumn("text", F.coalesce(F.array_join(F.col(temp_col)["text"], ""), text))
        .withColumn(
            "pii_kinds", F.coalesce(F.array_compact(F.col(temp_col)["kind"]), F.array())
        )
        .drop(temp_col)
    )


def _substitute_pseudonyms(
    text: Column, values: Column, make_pseudonym: Callable[[Column], Column]
) -> Column:
    """Return the rewritten ``text`` as segments, each with the ``kind`` of its leading pseudonym."""

    def build_candidate(value: Column, segment: Column) -> Column:
        format_matches = F.array(
            *(value.rlike(f"^(?:{fmt.pattern})$") for fmt in PII_FORMATS)
        )
        return let(
            F.array_position(format_matches, True) - 1,
            lambda format_idx: F.struct(
                value.alias("value"),
                segment.alias("piece"),
                format_idx.alias("number"),
                _dispatch_by_format(
                    format_idx, lambda fmt: F.when(fmt.is_valid(value), fmt.kind)
                ).alias("kind"),
            ),
        )

    def is_selected(covered: Column, candidate: Column) -> Column:
        return (covered <= 0) & candidate.kind.isNotNull()

    def get_covered_length(covered: Column, candidate: Column) -> Column:
        """Return how far a selected value extends past the start of the candidate's segment."""
        return F.when(
            is_selected(covered, candidate), F.length(candidate.value)
        ).otherwise(covered)

    def rewrite_segment(covered: Column, candidate: Column) -> Column:
        selected = is_selected(covered, candidate)
        suffix = F.substr(
            candidate.piece,
            F.greatest(get_covered_length(covered, candidate), F.lit(0)) + 1,
        )
        rewritten = F.concat_ws("", F.when(selected, make_pseudonym(candidate)), suffix)
        return F.struct(
            rewritten.alias("text"), F.when(selected, candidate.kind).alias("kind")
        )

    def select_and_rewrite(candidates: Column) -> Column:
        covered = scan_left(
            candidates,
            F.lit(0),
            lambda acc, candidate: get_covered_length(acc, candidate)
            - F.length(candidate.piece),
        )
        return F.zip_with(
            F.slice(covered, 1, F.size(candidates)), candidates, rewrite_segment
        )

    def build_candidates(segments: Column) -> Column:
        segments = F.concat(
            F.array(F.substr(segments[0], F.lit(2))),
            part(segments, 1, F.size(segments)),
        )
        return F.zip_with(F.array_prepend(values, None), segments, build_candidate)

    # Prepend a space so that a segment precedes the first candidate, even at the start of the text.
    return let(
        let(F.split(F.concat(F.lit(" "), text), _CANDIDATE_PATTERN), build_candidates),
        select_and_rewrite,
    )


def _dispatch_by_format(
    format_idx: Column, build_expr: Callable[[PiiFormat], Column]
) -> Column:
    cases = [(format_idx == i, build_expr(fmt)) for i, fmt in enumerate(PII_FORMATS)]
    return reduce(lambda acc, case: acc.when(*case), cases, F)


def _apply_feistel(
    encoded: Column, secret: Column, rounds: Sequence[int], direction: int
) -> Column:
    """Apply the Feistel network to a mixed-radix symbol sequence.

    Each round adds a keyed digest of every second symbol to the other symbols, modulo their radix.
    """

    def apply_round(symbols: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(symbols, lambda _, pos: (pos + round_idx) % 2 == 1)
        message = F.concat_ws(
            "|", secret, round_idx, F.size(symbols), fixed_half.cast("array<string>")
        )

        def shift_symbols(digest: Column) -> Column:
            def shift(symbol: Column, pos: Column) -> Column:
                radix = encoded[pos]["radix"]
                shifted = F.pmod(
                    symbol + direction * F.pmod(F.xxhash64(digest, pos), radix), radix
                )
                return F.when(
                    ((pos + round_idx) % 2 == 0) & (radix > 1), shifted
                ).otherwise(symbol)

            return F.transform(symbols, shift)

        return let(F.sha2(message, 256), shift_symbols)

    return F.aggregate(
        F.lit(list(rounds)), encoded["symbol"].cast("array<long>"), apply_round
    )
