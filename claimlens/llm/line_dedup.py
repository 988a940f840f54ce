"""Line deduplication: remove the lines that a site repeats on too many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.lines import unused, with_frequent_lines, without_lines

# Whoever reads a dozen pages of a site meets such a line.
RATIO = 1 / 12
# Even on a small site so many pages may share a heading by chance.
BY_CHANCE = 3


def drop_site_lines(docs: DataFrame, text: str = "text", site: str = "source", ratio: float = RATIO, by_chance: int = BY_CHANCE) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and n_removed_lines.

    A line is boilerplate when more than ``ratio`` of its site's different pages, and more than
    ``by_chance`` of them, carry it; case and spacing don't matter.  Other lines, blank
    ones included, stay as they are and in order.  A text of boilerplate only becomes
    empty; a null text stays null with 0 removed lines.  Pages with a null site form a
    site of their own; repeated rows are cut alike.  A column named n_removed_lines is
    replaced; an empty table gives no rows.
    """
    docs = docs.drop("n_removed_lines")
    frequent, cut = unused(docs, "frequent"), unused(docs, "cut")
    out = with_frequent_lines(docs, site, text, by_chance, ratio, frequent).withColumn(cut, without_lines(text, frequent))
    columns = [F.col(f"{cut}.text").alias(c) if c == text else F.col(c) for c in docs.columns]
    return out.select(*columns, F.col(f"{cut}.removed").alias("n_removed_lines"))
