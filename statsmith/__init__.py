"""statsmith: Spark operators for official statistics and person-level records.

The package cleans landed statistical cubes, delimited files and workbook
grids into tables, turns coarse bands into dense series, expands frequency
tables into seeded row-level data, applies tax schedules to person records and
reconciles the results with published figures.  Every operator is a plain
function over DataFrames or Columns, so it composes with ``df.transform``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "presets", "session"]
