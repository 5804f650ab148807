"""Parse fixed-width record layouts: SAS statements that define each field's position, width, type and label.

All layout files are read by one Spark job. Layouts are schemas, so jobs that parse records collect them to the driver.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortcast.functions.sql import literal, named_exprs
from cohortcast.runtime import collect_bounded, run_concurrently

# Entry formats: `@start NAME [$]width.` under INPUT, and `NAME = "text"` under LABEL.
FIELD_PATTERN = r"@(\d+)\s+([A-Z0-9_]+)\s+(\$?)(\d+)\."
LABEL_PATTERN = r'([A-Z0-9_]+)\s*=\s*"(.*)"'
# Tokens at the start of a line that open or close a section.
SECTION_MARKER_PATTERN = r"^\s*(INPUT|LABEL|;)"

MAX_CATALOG_FIELDS = 1_000_000


class Field(NamedTuple):
    """A string or numeric field in a fixed-width record."""

    name: str
    start: int
    width: int
    is_string: bool
    label: str | None = None

    @property
    def end(self) -> int:
        """The 1-based position of the field's last character."""
        return self.start + self.width - 1

    @property
    def metadata(self) -> dict[str, str]:
        """The label as a column comment, which is preserved in Parquet."""
        return {} if self.label is None else {"comment": self.label}


@dataclass(frozen=True)
class Layout:
    """A dataset's fields, in file order. ``conflict`` describes any schema mismatch with its stored table."""

    fields: tuple[Field, ...]
    conflict: str | None = None

    @cached_property
    def by_name(self) -> dict[str, Field]:
        return {field.name: field for field in self.fields}

    @property
    def fault(self) -> str | None:
        """The reason this layout cannot be used to parse records, or None if it is valid."""
        if not self.fields:
            return "the layout declares no field"
        if len(self.by_name) < len(self.fields):
            return "the layout names a field twice"
        if any(field.start < 1 or field.width < 0 for field in self.fields):
            return "the layout puts a field at an impossible position"
        return self.conflict

    @property
    def record_width(self) -> int | None:
        return max((field.end for field in self.fields), default=None)

    @cached_property
    def schema(self) -> StructType:
        """The converted table's schema."""
        types = {True: StringType(), False: DoubleType()}
        return StructType(
            [
                StructField(f.name, types[f.is_string], metadata=f.metadata)
                for f in self.fields
            ]
        )


Layouts = dict[str, Layout]


def _regex_to_sql(regex: str) -> str:
    """Quote a regex as a SQL literal, with flags so ``.`` matches any character and whitespace includes Latin-1."""
    return literal(f"(?sU){regex}")


def extract_section_lines(layouts_df: DataFrame) -> DataFrame:
    """Return non-empty INPUT and LABEL section lines as ``dataset``, ``line_no``, ``section`` and ``line_text``."""
    lines_df = layouts_df.selectExpr(
        "dataset",
        r"posexplode(split(decode(file_bytes, 'ISO-8859-1'), '\r\n|\r|\n')) AS (position, line)",
    )
    markers_df = lines_df.select(
        "dataset",
        *named_exprs(
            line_no="position + 1",
            mark=f"nullif(regexp_extract(line, {_regex_to_sql(SECTION_MARKER_PATTERN)}, 1), '')",
            rest=f"regexp_replace(line, {_regex_to_sql(SECTION_MARKER_PATTERN)}, '')",
        ),
    )
    line_window = Window.partitionBy("dataset").orderBy("line_no")
    sections_df = markers_df.select(
        "dataset",
        "line_no",
        F.last("mark", ignorenulls=True).over(line_window).alias("section"),
        F.regexp_replace("rest", r"(?U)\A\s+|\s+\z", "").alias("line_text"),
    )
    return sections_df.filter("section IN ('INPUT', 'LABEL') AND line_text != ''")


def find_unmatched_lines(layouts_df: DataFrame) -> DataFrame:
    """Return the lines that do not match their section's pattern and are therefore omitted from the catalog."""
    return extract_section_lines(layouts_df).filter(
        f"NOT IF(section = 'INPUT', line_text RLIKE {_regex_to_sql(FIELD_PATTERN)}, line_text RLIKE {_regex_to_sql(LABEL_PATTERN)})"
    )


def _extract_entries(
    layouts_df: DataFrame, section: str, regex: str, group_names: list[str]
) -> DataFrame:
    """Extract the first match on each line of a section, with one named column per capture group."""
    pattern = _regex_to_sql(regex)
    matched_df = extract_section_lines(layouts_df).filter(
        f"section = '{section}' AND line_text RLIKE {pattern}"
    )
    group_exprs = {
        name: f"regexp_extract(line_text, {pattern}, {index})"
        for index, name in enumerate(group_names, 1)
    }
    return matched_df.select("dataset", "line_no", *named_exprs(**group_exprs))


def parse_layout_labels(layouts_df: DataFrame) -> DataFrame:
    """Return ``dataset``, ``field_name`` and ``label``, keeping the last label in the file for each field."""
    labels_df = _extract_entries(
        layouts_df, "LABEL", LABEL_PATTERN, ["field_name", "label"]
    )
    return labels_df.groupBy("dataset", "field_name").agg(
        *named_exprs(label="max_by(label, line_no)")
    )


def parse_layout_fields(layouts_df: DataFrame) -> DataFrame:
    """Return one row per declared field, numbered in file order. Overlapping fields and duplicate names are kept."""
    entries_df = _extract_entries(
        layouts_df, "INPUT", FIELD_PATTERN, ["start", "field_name", "dollar", "width"]
    )
    return entries_df.selectExpr(
        "dataset",
        "row_number() OVER (PARTITION BY dataset ORDER BY line_no) AS ordinal",
        "field_name",
        "try_cast(start AS INT) AS start_pos",
        "try_cast(width AS INT) AS width",
        "dollar != '' AS is_string",
    )


def build_layout_catalog(layouts_df: DataFrame) -> DataFrame:
    """Build the codebook by left-joining the declared fields to their labels."""
    fields_df = parse_layout_fields(layouts_df)
    labelled_df = fields_df.join(
        parse_layout_labels(layouts_df).hint("merge"), ["dataset", "field_name"], "left"
    )
    return labelled_df.select(*fields_df.columns, "label")


def read_layouts(layouts_df: DataFrame) -> Layouts:
    """Collect every dataset's layout to the driver, including invalid layouts."""
    files, catalog = run_concurrently(
        layouts_df.sparkSession,
        lambda: collect_bounded(layouts_df.select("dataset"), "layout files"),
        lambda: collect_bounded(
            build_layout_catalog(layouts_df), "layout fields", MAX_CATALOG_FIELDS
        ),
    )
    fields_by_dataset: dict[str, list[Field]] = {
        file.dataset: [] for file in sorted(files)
    }
    for dataset, _, name, start, width, is_string, label in sorted(catalog):
        if start is None or width is None or start + width >= 2**31:
            start = width = 0
        fields_by_dataset[dataset].append(Field(name, start, width, is_string, label))
    return {
        dataset: Layout(tuple(fields)) for dataset, fields in fields_by_dataset.items()
    }


def filter_valid_layouts(layouts: Layouts, having: str | None = None) -> Layouts:
    """Return the valid layouts. If ``having`` is given, keep only those that declare a field with that name."""
    return {
        dataset: layout
        for dataset, layout in layouts.items()
        if layout.fault is None and (having is None or having in layout.by_name)
    }
