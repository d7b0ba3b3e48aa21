"""Format-preserving pseudonymization of PII (identifiers, dates and addresses) using only built-in Spark functions.

Each value is split into fields, which are permuted under a secret key. Pseudonyms remain valid: check digits are
correct and dates exist. The mapping is deterministic and one-to-one: equal values get equal pseudonyms in every
document, regardless of punctuation, and distinct values never collide. Anyone with the key can reverse it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closequarters.functions.columns import evaluate_once
from closequarters.llm.feistel import let, permuted

FIRST_YEAR, LAST_YEAR = 1900, 2099
MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
LONG_MONTHS = [1, 3, 5, 7, 8, 10, 12]
# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}

# Permutes an array of integers within their domains. Returns null if any is outside its domain.
Permute = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. ``rewrite`` returns the pseudonym, or null if the value is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, ``n_replaced`` and the ``kinds`` of PII replaced.

    The kinds are ``email`` (local part only), ``iban``, ``card``, ``ssn``, ``phone``, ``ip_address`` and ``date``
    (1900 to 2099). Values that fail checksum or range validation are left unchanged, as is all other text.
    With ``inverse``, the original values are restored, though a date may gain a leading zero.

    Null text stays null, with no replacements. Rows are processed independently, so ids may be null or duplicated.
    A digest of the key appears in the query plan, so treat plans and event logs as being as sensitive as the key.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    key_digest = sha256(key.encode()).hexdigest()

    def build_replacement(value: Column) -> Column:
        result = F.lit(None)
        for fmt in reversed(PII_FORMATS):
            pseudonym = fmt.rewrite(
                value, _make_permutation(f"{key_digest}:{fmt.kind}", inverse)
            )
            replacement = F.struct(
                F.lit(fmt.kind).alias("kind"), pseudonym.alias("pseudonym")
            )
            result = F.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement).otherwise(
                result
            )
        return result

    text = F.col("text")
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PII_PATTERN), 0)
    ).otherwise(F.array())
    pseudonyms = F.zip_with(
        "found.pseudonym",
        "values",
        lambda pseudonym, value: F.coalesce(pseudonym, value),
    )
    kinds = F.filter("found", lambda x: x["pseudonym"].isNotNull())["kind"]
    return (
        docs.select("doc_id", "text", evaluate_once(values=matches))
        .select("*", evaluate_once(found=F.transform("values", build_replacement)))
        .select(
            "doc_id",
            F.when(F.size(kinds) > 0, _replace_matches(text, PII_PATTERN, pseudonyms))
            .otherwise(text)
            .alias("text"),
            F.size(kinds).cast("bigint").alias("n_replaced"),
            kinds.alias("kinds"),
        )
    )


def _make_permutation(key: str, inverse: bool) -> Permute:
    def permute_if_valid(values: Column, domains: Column) -> Column:
        in_domain = F.zip_with(
            domains, values, lambda domain, value: F.array_contains(domain, value)
        )
        return F.when(
            F.forall(in_domain, lambda is_valid: is_valid),
            permuted(values, domains, F.lit(key), inverse),
        )

    return lambda values, domains: let(
        domains, lambda bound_domains: permute_if_valid(values, bound_domains)
    )


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match with the n-th replacement. Return null if ``replacements`` is null."""
    segments = F.zip_with(
        F.split(text, pattern, -1),
        replacements,
        lambda prefix, repl: F.concat_ws("", prefix, repl),
    )
    return F.array_join(segments, "")


def _extract_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _inclusive_range(low: int, high: int, step: int = 1) -> Column:
    return F.expr(f"sequence({low}, {high}, {step})")


def _range_containing(number: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Return the inclusive range containing ``number`` as an array, or null if there is none."""
    return F.coalesce(
        *(
            F.when(number.between(low, high), _inclusive_range(low, high))
            for low, high in ranges
        )
    )


def _permute_characters(value: Column, pattern: str, permute: Permute) -> Column:
    """Permute the characters matching ``pattern``, mapping digits to digits and letters to letters of the same case."""
    chars = _extract_matches(value, pattern)
    codes = F.transform(chars, lambda char: F.ascii(F.lower(char)))
    domains = F.transform(
        codes,
        lambda code: _range_containing(
            code, [(ord("0"), ord("9")), (ord("a"), ord("z"))]
        ),
    )

    def restore_case(code: Column, before: Column) -> Column:
        return F.when(before == F.lower(before), F.char(code)).otherwise(
            F.upper(F.char(code))
        )

    return _replace_matches(
        value, pattern, F.zip_with(permute(codes, domains), chars, restore_case)
    )


def _extract_numbers(value: Column) -> Column:
    return _extract_matches(value, r"\d+").cast("array<int>")


def _zero_pad(number: Column, before: Column) -> Column:
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(before), F.length(digits)), F.lit("0"))


def _replace_numbers(value: Column, numbers: Column) -> Column:
    return _replace_matches(
        value, r"\d+", F.zip_with(numbers, _extract_matches(value, r"\d+"), _zero_pad)
    )


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    return _permute_characters(value, "[A-Za-z0-9](?=.*@)", permute)


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """Permute all digits except the zone: the digit after a plus sign, or a 1 before an area code."""
    return _permute_characters(value, r"(?<!\+)(?!^1\D)\d", permute)


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Permute a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    pseudonym = let(
        _permute_characters(value, r"(?!^)\d(?!$)", permute), _with_luhn_digit
    )
    return F.when(value == _with_luhn_digit(value), pseudonym)


def _with_luhn_digit(value: Column) -> Column:
    payload = F.left(value, F.length(value) - 1)
    terms = F.transform(
        F.reverse(_extract_matches(payload, r"\d")),
        lambda digit, i: digit.cast("int") * (2 - i % 2),
    )
    total = F.aggregate(
        terms, F.lit(0), lambda acc, term: acc + term - F.when(term > 9, 9).otherwise(0)
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Permute an IBAN's account digits, preserving all letters and recomputing the two check digits."""
    pseudonym = let(
        _permute_characters(value, r"(?<=.{4})\d", permute), _with_mod_97_digits
    )
    return F.when(value == _with_mod_97_digits(value), pseudonym)


def _with_mod_97_digits(value: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    remainder = F.aggregate(
        _extract_matches(F.concat(account, country, F.lit("00")), r"\w"),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    domains = F.array(
        F.array_remove(_inclusive_range(1, 899), 666),
        _inclusive_range(1, 99),
        _inclusive_range(1, 9999),
    )
    return _replace_numbers(value, permute(_extract_numbers(value), domains))


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    same_width_domains = F.transform(
        _extract_numbers(value),
        lambda octet: _range_containing(octet, [(0, 9), (10, 99), (100, 255)]),
    )
    return _replace_numbers(value, permute(_extract_numbers(value), same_width_domains))


def _pseudonymize_date(value: Column, permute: Permute) -> Column:
    """Permute a date. Ambiguous dates are parsed month-first with slashes and day-first with other separators."""
    field_pattern = r"\d+|[A-Z][a-z]+"
    months = F.split(F.lit(" ".join(MONTHS)), " ")
    fields = _extract_matches(value, field_pattern)

    def format_field(number: Column, before: Column) -> Column:
        return F.when(F.array_contains(months, before), months[number - 1]).otherwise(
            _zero_pad(number, before)
        )

    def rewrite_date(numbers: Column) -> Column:
        month_first = (
            value.rlike("^[A-Z]")
            | (numbers[1] > 12)
            | (value.contains("/") & (numbers[0] <= 12))
        )
        # Positions of the year, month and day fields.
        positions = F.when(value.rlike(r"^\d{4}"), F.expr("array(0, 1, 2)")).when(
            month_first, F.expr("array(2, 0, 1)")
        )
        positions = positions.otherwise(F.expr("array(2, 1, 0)"))
        permuted_parts = let(
            F.transform(positions, lambda pos: numbers[pos]),
            lambda date: permute(date, _date_part_domains(date)),
        )
        ordered_parts = F.sort_array(
            F.zip_with(
                positions,
                permuted_parts,
                lambda pos, part: F.struct(pos, part.alias("number")),
            )
        )
        return _replace_matches(
            value,
            field_pattern,
            F.zip_with(ordered_parts["number"], fields, format_field),
        )

    numbers = F.transform(
        fields,
        lambda field: F.coalesce(
            field.try_cast("int"), F.array_position(months, field)
        ),
    )
    return let(numbers.cast("array<int>"), rewrite_date)


def _date_part_domains(date: Column) -> Column:
    """Return year, month and day domains that always form a valid date. Days readable as a month stay in 1-12."""
    month, day = date[1], date[2]
    years = _inclusive_range(FIRST_YEAR, LAST_YEAR)
    return (
        F.when(
            (month == 2) & (day == 29),
            F.array(
                _inclusive_range(FIRST_YEAR + 4, LAST_YEAR, 4),
                _inclusive_range(2, 2),
                _inclusive_range(29, 29),
            ),
        )
        .when(day == 31, F.array(years, F.lit(LONG_MONTHS), _inclusive_range(31, 31)))
        .when(
            day > 28,
            F.array(
                years,
                F.array_remove(_inclusive_range(1, 12), 2),
                _inclusive_range(29, 30),
            ),
        )
        .otherwise(
            F.array(
                years,
                _inclusive_range(1, 12),
                _range_containing(day, [(1, 12), (13, 28)]),
            )
        )
    )


MAILBOX_CHARACTER_PATTERN = r"[\w.%+À-ɏ-]"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
YEAR = r"(?:19|20)\d\d"
MONTH_NAME = f"(?:{'|'.join(MONTHS)})"
NUMERIC_DATE_PATTERN = "|".join(
    rf"{YEAR}[{sep}]\d\d?[{sep}]\d\d?|\d\d?[{sep}]\d\d?[{sep}]{YEAR}" for sep in "-/."
)
# The end of a space-separated IBAN can only be determined from its country code.
GROUPED_IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in IBAN_LENGTHS.items()
)
# If several formats match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<!{MAILBOX_CHARACTER_PATTERN}){MAILBOX_CHARACTER_PATTERN}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){{1,9}}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z0-9]{{15,34}}|{GROUPED_IBAN_PATTERN})",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone", r"\+\d(?:[ -]?\(?\d\)?){6,13}[ -]?\d(?!\.\d)", _pseudonymize_phone
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.)(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date",
        rf"{NUMERIC_DATE_PATTERN}|\d\d? {MONTH_NAME} {YEAR}|{MONTH_NAME} \d\d?,? {YEAR}",
        _pseudonymize_date,
    ),
)
# A match must not be part of a longer word, although a time may follow a date.
PII_PATTERN = rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"
