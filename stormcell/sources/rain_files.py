"""Parse raw rain gauge files: a ``label:;value`` preamble, a header, and one semicolon-separated line per hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, split

from stormcell.functions.text import empty_as_null
from stormcell.sources.raw_files import RawFiles, explode_lines

_PREAMBLE_LINES = 8
# 1-based numbers of the preamble lines that identify the gauge.
_GAUGE_LINES = {"uf": 2, "municipio": 3, "codigo_posto": 4}
# The leading fields of a data line; the rest are weather measurements that no job uses.
_READING_FIELDS = ("data_utc", "hora_utc", "chuva_mm_raw")


def parse_rain_files(files: RawFiles) -> DataFrame:
    """Return one raw reading per data line, with the source file's ``file_name`` and ``modified_at``."""
    gauge_cols = {
        name: empty_as_null(get(split(get("head", line_number - 1), ";"), 1))
        for name, line_number in _GAUGE_LINES.items()
    }
    lines_df = explode_lines(
        files.chunks(head_lines=_PREAMBLE_LINES + 1).withColumns(gauge_cols),
        files.encoding,
    )
    split_df = lines_df.withColumn("line", split("line", ";", len(_READING_FIELDS) + 1))
    reading_cols = {
        name: get("line", position) for position, name in enumerate(_READING_FIELDS)
    }
    return split_df.withColumns(reading_cols).drop("line")
