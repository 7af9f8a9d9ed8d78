"""Text expressions that cut monthly pages into blocks, lines and cells.

Everything here is a built-in string or higher-order function applied to one
page row at a time, so parsing is a narrow stage: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourly_archive.model import (
    CELL_PATTERN,
    CELL_WIDTH,
    DATA_BLOCK_CLOSE,
    DATA_BLOCK_OPEN,
    HEADER_LINES,
    HOURS_PER_DAY,
    MISSING_TOKEN,
)

# Any markup tag, from "<" to the next ">" (may span lines).
TAG_PATTERN = r"<[^>]*>"


def strip_tags(text: Column) -> Column:
    """Remove every tag and keep the text between tags."""
    return F.regexp_replace(text, TAG_PATTERN, "")


def data_block(html: Column) -> Column:
    """Text of the first ``<pre class="data">`` block, tags removed.

    NULL when the html is NULL, has no opening tag, or has no ``</pre>`` after
    it.  Uses plain substring search, which is cheaper than a regular
    expression on pages of up to ~100 KB.
    """
    start = F.instr(html, DATA_BLOCK_OPEN)
    rest = html.substr(start + F.lit(len(DATA_BLOCK_OPEN)), F.length(html))
    end = F.instr(rest, DATA_BLOCK_CLOSE)
    inner = rest.substr(F.lit(1), end - F.lit(1))
    return F.when((start > 0) & (end > 0), strip_tags(inner))


def day_lines(block: Column, header_lines: int = HEADER_LINES) -> Column:
    """Array of day lines: split at ``\\n`` (dropping a ``\\r`` before it),
    skip the header lines, drop lines that are empty or only spaces."""
    lines = F.split(block, "\r?\n")
    return F.filter(lines, lambda line, i: (i >= header_lines) & (F.trim(line) != F.lit("")))


def fixed_width_cells(line: Column) -> Column:
    """Array of 24 fixed-width cells; hour h starts at 1-based column
    4 + 4*h + h div 8.  Touching values such as `` -95-102`` split correctly."""
    return F.array(*[line.substr(4 + CELL_WIDTH * h + h // 8, CELL_WIDTH) for h in range(HOURS_PER_DAY)])


def whitespace_cells(line: Column) -> Column:
    """Tokens of a line split at runs of spaces and tabs, without the day label."""
    trimmed = F.regexp_replace(line, r"^[ \t]+|[ \t]+$", "")
    tokens = F.split(trimmed, r"[ \t]+")
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))


def day_label(line: Column) -> Column:
    """The printed day label: the first two characters, trimmed."""
    return F.trim(line.substr(F.lit(1), F.lit(2)))


def is_integer_cell(cell: Column) -> Column:
    """True for an optional minus sign followed by one to four digits."""
    return cell.rlike(CELL_PATTERN)


def cell_value(cell: Column) -> Column:
    """The integer in a cell, or NULL when the cell is not such an integer.
    The missing-value token 9999 is kept."""
    return F.when(is_integer_cell(cell), cell.cast("int"))


def mask_missing(value: Column, token: int = MISSING_TOKEN) -> Column:
    """NULL for the missing-value token; every other value unchanged."""
    return F.nullif(value, F.lit(token))


def _valid_cell_pattern() -> str:
    """Every 4-character text whose space-trimmed form is an optional minus
    sign and one or more digits, as one alternation (16 forms: leading
    spaces, sign, digits, trailing spaces adding up to the cell width)."""
    forms = []
    for sign in ("", "-"):
        for digits in range(1, CELL_WIDTH - len(sign) + 1):
            pad = CELL_WIDTH - len(sign) - digits
            for lead in range(pad, -1, -1):
                forms.append((pad - lead, " " * lead + sign + f"[0-9]{{{digits}}}" + " " * (pad - lead)))
    # Right-aligned forms (no trailing spaces) first: they are the usual ones.
    return "(?:" + "|".join(form for _, form in sorted(forms, key=lambda f: f[0])) + ")"


# A full day line: 3 label columns, then three blocks of eight cells, the
# blocks separated by one column that belongs to no cell.
LINE_WIDTH = 3 + HOURS_PER_DAY * CELL_WIDTH + 2
_VALID_LINE = "(?s)^.{3}" + ".".join([f"{_valid_cell_pattern()}{{8}}"] * 3)


def line_is_valid(line: Column) -> Column:
    """True when all 24 cells of a line are integer cells.  The line is
    padded with spaces to full width first (a trimmed cell is unchanged by
    that; a missing cell becomes blank, which is invalid as empty is), then
    checked with one regular expression."""
    return F.rpad(line, LINE_WIDTH, " ").rlike(_VALID_LINE)


def grid_is_valid(lines: Column) -> Column:
    """True when every cell of every line is an integer cell."""
    return F.forall(lines, line_is_valid)


def line_values(line: Column, token: int = MISSING_TOKEN) -> Column:
    """The 24 integers of a valid day line, the missing token as NULL.

    Written as 24 explicit expressions (no lambda), so on an exploded line
    column it compiles into whole-stage generated code."""
    cells = [line.substr(4 + CELL_WIDTH * h + h // 8, CELL_WIDTH) for h in range(HOURS_PER_DAY)]
    return F.array(*[F.nullif(F.trim(c), F.lit(str(token))).cast("int") for c in cells])


def grid_values(lines: Column, token: int = MISSING_TOKEN) -> Column:
    """The integers of a whole valid grid, day by day and hour by hour."""
    return F.flatten(F.transform(lines, lambda line: line_values(line, token)))
