"""Parsing hourly page-count lines and deciding which rows are articles.

A page-count line is ``project title views bytes`` separated by single
spaces; the hour it covers exists only in the name of its file,
``pagecounts-yyyyMMdd-HHmmss``.  Titles are raw and never URL-decoded, and
every rule below is case-sensitive.

Two presets of the article rule exist.  The monthly form requires the
delimiter, so a bare title such as ``Help`` or ``PNG`` stays an article.  The
hourly form also drops titles that equal a namespace or a suffix.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

# Namespaces whose pages are not articles: four plain ones, then eight that
# also have a "_talk" variant.
NAMESPACES = (
    "Media", "Special", "Talk", "Portal",
    "User", "User_talk", "Project", "Project_talk", "File", "File_talk",
    "MediaWiki", "MediaWiki_talk", "Template", "Template_talk", "Help", "Help_talk",
    "Category", "Category_talk", "Wikipedia", "Wikipedia_talk",
)
# File suffixes of images and text files (after the last dot), case-sensitive.
SUFFIXES = ("jpg", "gif", "png", "JPG", "GIF", "PNG", "txt", "ico")
# Whole titles that are site boilerplate rather than articles.
BOILERPLATE_TITLES = ("Main_Page", "Search", "404_error/", "Hypertext_Transfer_Protocol")

# Characters stripped from both ends of a raw line.
OUTER_WHITESPACE = " \t\r\n"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
FILE_DATE_PATTERN = r"pagecounts-([0-9]{8})"


def strip_line(line: Column) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds from both ends."""
    return F.btrim(line, F.lit(OUTER_WHITESPACE))


def to_bigint(text: Column) -> Column:
    """The text as a bigint when it is a plain integer that fits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def file_day(log_file: Column) -> Column:
    """The date in a ``pagecounts-yyyyMMdd-...`` file name, NULL when absent or invalid."""
    digits = F.regexp_extract(log_file, FILE_DATE_PATTERN, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def field(text: Column, n: int, n_fields: Column) -> Column:
    """The ``n``-th (1-based) single-space-separated field, NULL when there are fewer."""
    return F.when(n_fields >= n, F.substring_index(F.substring_index(text, " ", n), " ", -1))


def parse_lines(df: DataFrame, line: str = "line", log_file: str = "log_file") -> DataFrame:
    """Add the parsed fields of each raw line.

    Adds ``stripped``, ``n_fields``, ``project``, ``title``, ``views_text``,
    ``views``, ``bytes`` and ``day``.  Bad rows are kept with NULLs so that
    raw counts stay right; validity is decided by the predicates below.

    Fields are cut with ``substring_index`` and counted from the number of
    spaces, with no array per row: filters re-derive these expressions at
    each use, so they are kept cheap.
    """
    stripped = F.col("stripped")
    n_fields = F.length(stripped) - F.length(F.replace(stripped, F.lit(" "), F.lit(""))) + 1
    return (
        df.withColumn("stripped", strip_line(F.col(line)))
        .withColumn("n_fields", n_fields.cast("int"))
        .withColumn("project", field(stripped, 1, F.col("n_fields")))
        .withColumn("title", field(stripped, 2, F.col("n_fields")))
        .withColumn("views_text", field(stripped, 3, F.col("n_fields")))
        .withColumn("views", to_bigint(F.col("views_text")))
        .withColumn("bytes", to_bigint(field(stripped, 4, F.col("n_fields"))))
        .withColumn("day", file_day(F.col(log_file)))
    )


def monthly_reject_reason(day: str = "day") -> Column:
    """Why a parsed row fails the monthly validity rule, NULL for a valid row."""
    return (
        F.when(F.col(day).isNull(), F.lit("no_file_date"))
        .when(F.col("n_fields") != 4, F.lit("field_count"))
        .when(~F.coalesce(F.col("title").rlike(r"\S"), F.lit(False)), F.lit("blank_title"))
        .when(F.col("views").isNull(), F.lit("bad_views"))
    )


def is_hourly_valid() -> Column:
    """Hourly validity: three or more fields, a non-empty title and integer views."""
    return (F.col("n_fields") >= 3) & (F.length("title") > 0) & F.col("views").isNotNull()


def in_project(project: Column, name: str = "en") -> Column:
    """Exact project match, so ``EN`` and ``en.b`` fail."""
    return project == F.lit(name)


def in_namespace(title: Column, names=NAMESPACES, match_bare: bool = False) -> Column:
    """The text before the first colon is a listed namespace.

    With ``match_bare`` a title without a colon that equals a namespace also
    matches.
    """
    prefixed = F.lit(False)
    for name in names:
        prefixed = prefixed | title.startswith(name + ":")
    if match_bare:
        prefixed = prefixed | title.isin(list(names))
    return prefixed


def has_suffix(title: Column, suffixes=SUFFIXES, match_bare: bool = False) -> Column:
    """The text after the last dot is a listed suffix.

    With ``match_bare`` a title without a dot that equals a suffix also matches.
    """
    dotted = F.lit(False)
    for suffix in suffixes:
        dotted = dotted | title.endswith("." + suffix)
    if match_bare:
        dotted = dotted | title.isin(list(suffixes))
    return dotted


def starts_lowercase(title: Column) -> Column:
    """The first character is an ASCII lower-case letter."""
    return title.rlike("^[a-z]")


def is_boilerplate(title: Column, titles=BOILERPLATE_TITLES) -> Column:
    return title.isin(list(titles))


def excluded_title_pattern(match_bare: bool = False) -> str:
    """One anchored regular expression matching every title the article rule excludes.

    Built from the lists above; equivalent to the OR of ``in_namespace``,
    ``has_suffix``, ``starts_lowercase`` and ``is_boilerplate``.  A single
    pattern keeps the title expression evaluated once per row, where
    separate predicates would each re-derive it inside the filter.
    """
    alts = [
        "(?:%s):.*" % "|".join(map(re.escape, NAMESPACES)),
        r".*\.(?:%s)" % "|".join(map(re.escape, SUFFIXES)),
        "[a-z].*",
        "|".join(map(re.escape, BOILERPLATE_TITLES)),
    ]
    if match_bare:
        alts.append("|".join(map(re.escape, NAMESPACES + SUFFIXES)))
    return r"(?s)^(?:%s)\z" % "|".join(alts)


def is_article(project: Column, title: Column, match_bare: bool = False) -> Column:
    """The article rule: an ``en`` row whose title is in no excluded class."""
    return in_project(project) & ~title.rlike(excluded_title_pattern(match_bare))
