"""Sources and sinks: landed cubes, delimited lines, sheet grids, ledgers and tables."""
