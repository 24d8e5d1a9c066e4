"""Anchors for each kind of PII, and the parsers that expand them into validated spans.

A parser takes lowercased text, the anchor's start and end, and the offset up to which its detector has consumed the
text. It returns ``(start, end, is_valid)``. The text up to ``end`` is consumed whether or not the span is valid.
"""

import ipaddress
import string
from collections.abc import Callable
from typing import NamedTuple

DIGITS = frozenset(string.digits)
LETTERS = frozenset(string.ascii_lowercase)
ALPHANUMERIC = DIGITS | LETTERS
MAILBOX_CHARS = ALPHANUMERIC | set("._%+-")
DOMAIN_LABEL_CHARS = ALPHANUMERIC | set("-")
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = DIGITS | set("abcdef:")
USER_INFO_CHARS = ALPHANUMERIC | set("._~%!$&*+=:-")
SECRET_CHARS = ALPHANUMERIC | set("._~%!#$*+/=@^-")
TOKEN_CHARS = ALPHANUMERIC | set("._~+/=-")

ACCOUNT_CUES = (
    "account",
    "acct",
    "member id",
    "mrn",
    "passport",
    "policy",
    "routing",
    "social security",
    "ssn",
)
CUE_FILLERS = ("number", "no", "id", "is")
SECRET_CUES = (
    "access_key",
    "api key",
    "api-key",
    "api_key",
    "apikey",
    "passwd",
    "password",
    "secret",
    "token",
)
PHONE_CUES = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
AUTHORIZATION_SCHEMES = ("basic", "bearer")

# Country codes from the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "no",
    16: "be",
    18: "dk fi fo gl nl sd",
    19: "mk si",
    20: "at ba ee kz lt lu mn xk",
    21: "ch hr li lv",
    22: "bg bh cr de gb ge ie me rs va",
    23: "ae gi il iq om tl",
    24: "ad cz es md pk ro sa se sk tn vg",
    25: "ly pt st",
    26: "is tr",
    27: "fr gr it mc mr sm",
    28: "al az by cy do gt hu lb pl sv",
    29: "br eg ps qa ua",
    30: "jo kw mu",
    31: "mt sc",
    32: "lc",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}

MIN_TOKEN_CHARS = 12
MAX_IPV6_CHARS = 39
MAX_CUE_GAP = 4

ParseResult = tuple[int, int, bool]


class Detector(NamedTuple):
    kind: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], ParseResult]


def _scan_forward(text: str, position: int, allowed, most: int | None = None) -> int:
    limit = len(text) if most is None else min(len(text), position + most)
    while position < limit and text[position] in allowed:
        position += 1
    return position


def _scan_backward(text: str, position: int, allowed, min_position: int) -> int:
    while position > min_position and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_groups(
    text: str, start: int, allowed, separators: str, most: int | None = None
) -> tuple[list[str], int]:
    """Return up to ``most`` runs of allowed characters, delimited by single separators, and the last run's end."""
    groups, end = [], start
    while (
        len(groups) != most
        and (group_end := _scan_forward(text, start, allowed)) > start
    ):
        groups.append(text[start:group_end])
        start, end = group_end + 1, group_end
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _parse_email(text: str, at: int, after: int, consumed: int) -> ParseResult:
    start = _scan_backward(text, at, MAILBOX_CHARS, consumed)
    labels, end = _scan_groups(text, after, DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < at and len(labels) > 1 else (at, after, False)


def _parse_ipv4(text: str, start: int, *_) -> ParseResult:
    octets, end = _scan_groups(text, start, DIGITS, ".", most=4)
    return (
        start,
        end,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, *_) -> ParseResult:
    groups, end = _scan_groups(text, start, DIGITS, " -")
    digits = "".join(groups)
    return start, end, 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, start: int, after: int, _) -> ParseResult:
    number = text[start : _scan_forward(text, after, PHONE_CHARS)].rstrip(" ().-")
    return start, start + len(number), 9 <= sum(map(DIGITS.__contains__, number)) <= 15


def _parse_ipv6(text: str, colon: int, after: int, consumed: int) -> ParseResult:
    start = _scan_backward(text, colon, IPV6_CHARS, consumed)
    end = _scan_forward(text, after, IPV6_CHARS)
    has_word_boundaries = not (
        text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    )
    # Matches with only two groups, such as "add::face", are more likely source code than an address.
    if (
        not has_word_boundaries
        or end - start > MAX_IPV6_CHARS
        or sum(map(bool, text[start:end].split(":"))) < 3
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_url_credentials(text: str, scheme_end: int, start: int, _) -> ParseResult:
    """Parse the user and password in ``scheme://user:password@host``."""
    end = _scan_forward(text, start, USER_INFO_CHARS)
    return (
        start,
        end,
        text[scheme_end - 1 : scheme_end] in ALPHANUMERIC
        and end > start
        and text[end : end + 1] == "@",
    )


def _find_value_start(text: str, cue_start: int, cue_end: int) -> int | None:
    """Return the value's offset after a cue, skipping fillers such as "no.: ", or None if the cue is inside a word."""
    if (
        text[cue_start - 1 : cue_start].isalnum()
        or text[cue_end : cue_end + 1].isalnum()
    ):
        return None
    position = _scan_forward(text, cue_end, " .:#=_", MAX_CUE_GAP)
    for filler in CUE_FILLERS:
        end = position + len(filler)
        if text[position:end] == filler and text[end : end + 1] not in ALPHANUMERIC:
            position = _scan_forward(text, end, " .:#=", MAX_CUE_GAP)
    return position


def _parse_iban(text: str, anchor_start: int, anchor_end: int, _) -> ParseResult:
    """Parse an IBAN that follows the "iban" cue, or a standalone IBAN of the expected length for its country.

    Ordinary words may follow the IBAN's groups, so the longest candidate that passes the mod-97 check is used.
    """
    if text[anchor_end - 1] in DIGITS:
        start = (
            None if text[anchor_start - 1 : anchor_start].isalnum() else anchor_start
        )
        valid_lengths = [IBAN_LENGTHS[text[anchor_start : anchor_start + 2]]]
    else:
        start = _find_value_start(text, anchor_start, anchor_end)
        valid_lengths = range(15, 35)
    groups = (
        [] if start is None else _scan_groups(text, start, ALPHANUMERIC, " ", most=9)[0]
    )
    for n_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:n_groups])
        if len(iban) in valid_lengths and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return start, start + len(iban) + n_groups - 1, True
    return anchor_start, anchor_end, False


def _parse_account(text: str, cue_start: int, cue_end: int, _) -> ParseResult:
    start = _find_value_start(text, cue_start, cue_end)
    if start is None:
        return cue_start, cue_end, False
    groups, end = _scan_groups(text, start, ALPHANUMERIC, "-", most=6)
    if end - start > 34 or sum(map(DIGITS.__contains__, "".join(groups))) < 6:
        return cue_start, cue_end, False
    return start, end, True


def _parse_secret(text: str, cue_start: int, cue_end: int, _) -> ParseResult:
    """Parse the value in ``password=...`` or ``"token": "..."``.

    An unquoted alphabetic word after a colon is treated as prose.
    """
    separator_pos = _scan_forward(text, cue_end, " \"'", MAX_CUE_GAP)
    if text[separator_pos : separator_pos + 1] not in (":", "="):
        return cue_start, cue_end, False
    start = _scan_forward(text, separator_pos + 1, " \"'", MAX_CUE_GAP)
    value = text[start : _scan_forward(text, start, SECRET_CHARS)].rstrip(".")
    is_assignment = text[separator_pos] == "=" or text[start - 1] in "\"'"
    return (
        start,
        start + len(value),
        len(value) >= 6 and (is_assignment or not value.isalpha()),
    )


def _parse_access_token(text: str, cue_start: int, cue_end: int, _) -> ParseResult:
    """Parse the credential after an authorization scheme.

    Any token is accepted in an Authorization header. Elsewhere it must be a long bearer token containing a digit.
    """
    start = _scan_forward(text, cue_end, " ", MAX_CUE_GAP)
    if start == cue_end or text[cue_start - 1 : cue_start].isalnum():
        return cue_start, cue_end, False
    token = text[start : _scan_forward(text, start, TOKEN_CHARS)].rstrip(".")
    in_header = text.endswith(
        "authorization",
        0,
        _scan_backward(text, cue_start, " :=\"'", max(0, cue_start - MAX_CUE_GAP)),
    )
    looks_random = len(token) >= MIN_TOKEN_CHARS and not DIGITS.isdisjoint(token)
    if token and (in_header or (looks_random and text[cue_start:cue_end] == "bearer")):
        return start, start + len(token), True
    return cue_start, cue_end, False


def _parse_local_phone(text: str, cue_start: int, cue_end: int, _) -> ParseResult:
    """Parse a phone number of 7 to 15 digits, rejecting dates. Without a country code, only the cue identifies it."""
    start = _find_value_start(text, cue_start, cue_end)
    number = (
        text[start : _scan_forward(text, start, PHONE_CHARS)]
        .split(". ")[0]
        .rstrip(" ().-")
        if start
        else ""
    )
    is_date = list(map(len, _scan_groups(number, 0, DIGITS, ".-")[0])) in (
        [4, 2, 2],
        [2, 2, 4],
    )
    if is_date or not 7 <= sum(map(DIGITS.__contains__, number)) <= 15:
        return cue_start, cue_end, False
    return start, start + len(number), True


DETECTORS = (
    Detector("email", ("@",), _parse_email),
    Detector("ip", tuple(string.digits), _parse_ipv4),
    Detector("card", tuple(string.digits), _parse_card),
    Detector("phone", tuple(f"+{digit}" for digit in string.digits), _parse_phone),
    Detector("ipv6", (":",), _parse_ipv6),
    Detector("url_login", ("://",), _parse_url_credentials),
    Detector(
        "iban",
        (
            "iban",
            *(country + digit for country in IBAN_LENGTHS for digit in string.digits),
        ),
        _parse_iban,
    ),
    Detector("account", ACCOUNT_CUES, _parse_account),
    Detector("secret", SECRET_CUES, _parse_secret),
    Detector("access_token", AUTHORIZATION_SCHEMES, _parse_access_token),
    Detector("local_phone", PHONE_CUES, _parse_local_phone),
)
