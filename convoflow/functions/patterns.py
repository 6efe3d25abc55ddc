"""Regular expressions of the log's formats, in Java regex syntax.

Java's \\w, \\d and \\s are ASCII-only by default, so classes that must cover
Hangul and other scripts are spelled with Unicode properties.
"""

# Stored message ids: YYYYMMDD_ then five or more digits.
RE_ID = r"^[0-9]{8}_[0-9]{5,}\z"
# Malformed ids that embed a long user token and a hex digest (current policy).
RE_ID_LONG = r"^[0-9]{8}_[^_]{11,}_[a-f0-9]+\z"
# Malformed ids of the older policy: alphanumeric token and an 8-hex digest.
RE_ID_LEGACY = r"^[0-9]{8}_[a-zA-Z0-9]+_[a-f0-9]{8}\z"
# Any id that starts with a day and an underscore followed by digits only.
RE_ID_DIGITS = r"^[0-9]{8}_[0-9]+\z"

# In-app click: a word character directly followed by (KR:<digits>).
RE_CLICK = r"[\p{L}\p{N}_]\(KR:\p{Nd}+\)"
# One trailing topic word: news, stock, info, analysis (at the end, or before
# one final newline; (?d) makes \n the only line terminator).
RE_SUFFIX = r"(?d)(?:뉴스|주식|정보|분석)$"
# A sector or theme word: the syllable 주 ending a word.
RE_THEME = r"주(?:$|[^\p{L}\p{N}_])"
# Runs of blank lines.
RE_BLANK = r"(?U)\n\s*\n"
# Feed event time: date, T or space, time, optional fraction and offset.
RE_FEED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
# Spreadsheet wall-clock time: as above, without an offset.
RE_FILE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
# Non-white-space runs (Unicode white space; zero-width space is not white space).
RE_TOKEN = r"(?U)\S+"

# Characters that may not touch a searched term: ASCII letters, digits, Hangul syllables.
TERM_NEIGHBOUR = "a-zA-Z0-9가-힣"


def quote(term: str) -> str:
    """Quote a literal for use inside a Java regex."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def whole_term(term: str) -> str:
    """A term whose neighbours are not ASCII alphanumerics or Hangul syllables."""
    return f"(?<![{TERM_NEIGHBOUR}]){quote(term)}(?![{TERM_NEIGHBOUR}])"


def keyword_alternation(keywords: list[str]) -> str:
    """Keywords not preceded by a word character and not followed by Hangul."""
    alt = "|".join(quote(k) for k in keywords)
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{alt})(?![가-힣])"
