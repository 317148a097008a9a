"""Reference SQL queries for cross-checking the library's results in DuckDB.

Every ``sql`` folder in the package contains one SELECT per file, written for clarity rather than scale. A
statement may reference the input tables, and other statements by file name. A reference of the form
``historical.name`` evaluates that statement using only the staged records from the historical load.
"""

import re
from functools import cache
from pathlib import Path

_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?(Z|[+-](0[0-9]|1[0-5]):[0-5][0-9])?)?"
)
_IS_TIMESTAMP = (
    f"regexp_full_match(TEXT, '{_TIMESTAMP_PATTERN}') AND TEXT NOT LIKE '0000%'"
)
_IS_DECIMAL = "regexp_full_match(TEXT, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"

# Macros that the statements call as as_name(column). TEXT is a placeholder for the trimmed column.
_SQL_MACROS = {
    "text": "nullif(TEXT, '')",
    "label": "lower(TEXT)",
    "boolean": "(CASE lower(TEXT) WHEN 'true' THEN true WHEN 'false' THEN false END)",
    "digits": "(CASE WHEN regexp_full_match(TEXT, '[0-9]+') THEN TRY_CAST(TEXT AS BIGINT) END)",
    "digits_point_zero": (
        "(CASE WHEN regexp_full_match(TEXT, '[0-9]+([.]0+)?') THEN TRY_CAST(split_part(TEXT, '.', 1) AS BIGINT) END)"
    ),
    "decimal": f"(CASE WHEN {_IS_DECIMAL} THEN TRY_CAST(TEXT AS DECIMAL(38, 20)) END)",
    "cents": (
        f"(CASE WHEN {_IS_DECIMAL} AND NOT regexp_matches(TEXT, '[.][0-9][0-9]+[1-9]') "
        "THEN TRY_CAST(TEXT AS DECIMAL(38, 2)) END)"
    ),
    "date": f"(CASE WHEN {_IS_TIMESTAMP} THEN TRY_CAST(left(TEXT, 10) AS DATE) END)",
    "time": (
        f"(CASE WHEN {_IS_TIMESTAMP} THEN TRY_CAST(regexp_replace(TEXT, '(Z|[+-]..:..)$', '') AS TIMESTAMP) "
        "- coalesce(TRY_CAST(ltrim(regexp_extract(TEXT, '[+-]..:..$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY) END)"
    ),
}


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def _expand_macros(statement: str) -> str:
    return re.sub(
        rf"\bas_({'|'.join(_SQL_MACROS)})\(([\w.]+)\)",
        lambda match: _SQL_MACROS[match[1]].replace("TEXT", f"trim({match[2]}, ' ')"),
        statement,
    )


def _add_ctes(name: str, is_historical: bool, ctes: dict[str, str]) -> str:
    """Add the CTEs for a table or statement in dependency order and return the relation name to select from."""
    cte_name = f"{name}_when_historical" if is_historical else name

    def resolve(match: re.Match) -> str:
        return match[1] + _add_ctes(match[3], is_historical or bool(match[2]), ctes)

    if cte_name in ctes:
        return cte_name
    if name in _load_statements():
        sql = re.sub(
            r"\b((?:FROM|JOIN)\s+)(historical\.)?(\w+)",
            resolve,
            _expand_macros(_load_statements()[name]),
        )
        ctes[cte_name] = re.sub(
            r"\b\w+(?=\.[\w*])",
            lambda match: _add_ctes(match[0], is_historical, ctes),
            sql,
        )
    elif is_historical and name.startswith("stg_"):
        ctes[cte_name] = f"SELECT * FROM {name} WHERE source_load_type = 'historical'\n"
    return cte_name if cte_name in ctes else name


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained DuckDB query over the input tables. Its timestamps are timezone-naive UTC."""
    if not has_sql(name):
        raise KeyError(f"No SQL states {name}.")
    ctes: dict[str, str] = {}
    _add_ctes(name, False, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
