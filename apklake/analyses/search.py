"""Search the corpus for literal terms. All terms must match, and an empty term list returns no rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from apklake.functions import aggregates
from apklake.functions.content import is_smali, is_text
from apklake.functions.globs import ALL_APPS
from apklake.functions.text import contains_all, split_lines
from apklake.operators import filters
from apklake.operators.releases import aggregate_by_release
from apklake.schemas import FILE_ID

_METHOD_START = ".method "
_METHOD_END = ".end method"


def text_search(
    corpus: DataFrame,
    terms: Sequence[str] | None,
    apps: Sequence[str] = ALL_APPS,
    extensions: Sequence[str] | None = None,
    path_fragment: str | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return the ``paths`` of text files containing all terms, per release. Terms may be on different lines.

    ``case_sensitive`` applies to the terms and the path fragment, but not to extensions.
    """
    files = filters.of_apps(corpus, apps).where(is_text() & lit(bool(terms)))
    files = filters.filter_by_path(
        filters.filter_by_extension(files, extensions), path_fragment, case_sensitive
    )
    return aggregate_by_release(
        filters.filter_by_text(files, terms or [], case_sensitive), aggregates.paths()
    )


def find_code_hits(
    corpus: DataFrame,
    terms: Sequence[str] | None,
    package: str | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return one row per smali line that contains all terms."""
    files = filters.filter_by_package(
        corpus.where(is_smali() & lit(bool(terms))), package, case_sensitive
    )
    return filters.find_matching_lines(files, terms or [], case_sensitive)


def code_scan(
    corpus: DataFrame,
    terms: Sequence[str] | None,
    apps: Sequence[str] = ALL_APPS,
    package: str | None = None,
    with_developers: bool = True,
    with_classes: bool = True,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return the smali ``lines`` containing all terms, per release, optionally with developers and classes."""
    agg_exprs = [aggregates.lines()]
    if with_developers:
        agg_exprs.append(aggregates.collect_developers())
    if with_classes:
        agg_exprs.append(aggregates.collect_class_list())
    return aggregate_by_release(
        find_code_hits(filters.of_apps(corpus, apps), terms, package, case_sensitive),
        *agg_exprs
    )


def search_with_context(
    corpus: DataFrame,
    terms: Sequence[str],
    context: int = 2,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return each text line containing all terms, with ``context`` lines on each side and its method declaration.

    Context lines are sliced from the file's line array, so only the hits are shuffled.
    """
    lines = col("lines")
    line_numbers = sequence(lit(1), size(lines))

    def get_line(line_no: Column) -> Column:
        return element_at(lines, line_no)

    def is_method_boundary(line_no: Column) -> Column:
        return get_line(line_no).startswith(_METHOD_START) | get_line(
            line_no
        ).startswith(_METHOD_END)

    def build_excerpt(line_no: Column) -> Column:
        context_start = greatest(line_no - context, lit(1))
        boundary_line = get_line(
            array_max(
                F.filter("boundaries", lambda boundary_no: boundary_no <= line_no)
            )
        )
        return struct(
            line_no.cast("long").alias("line_no"),
            get_line(line_no).alias("line"),
            F.slice(lines, context_start, line_no - context_start).alias(
                "lines_before"
            ),
            F.slice(lines, line_no + 1, context).alias("lines_after"),
            when(boundary_line.startswith(_METHOD_START), boundary_line).alias(
                "method_line"
            ),
        )

    files = filters.filter_by_text(
        corpus.where(is_text() & lit(bool(terms))), terms, case_sensitive
    )
    hit_line_numbers = F.filter(
        line_numbers,
        lambda line_no: contains_all(get_line(line_no), terms, case_sensitive),
    )
    return (
        files.select(*FILE_ID, split_lines(col("content_text")).alias("lines"))
        .withColumn("boundaries", F.filter(line_numbers, is_method_boundary))
        .select(*FILE_ID, inline(transform(hit_line_numbers, build_excerpt)))
        .distinct()
    )
