"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The statements in `sql/` are written for clarity, not speed, and the tests compare each query with its reference SQL.
They share the CTEs in `sql/terms/` and the macros below, which are called like `$host(column)`.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable

_SQL_DIR = resources.files(__package__) / "sql"

_SQL_MACROS = {
    "stripped": "trim(@, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))",
    "moment": """(CASE WHEN regexp_full_match($stripped(@), '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
                        AND $stripped(@) >= '0001' THEN try_strptime($stripped(@), '%Y%m%d%H%M%S') END)""",
    "digits": "(CASE WHEN year(@) BETWEEN 1 AND 9999 THEN strftime(@, '%Y%m%d%H%M%S') END)",
    "bare": "regexp_replace(@, '^[hH][tT][tT][pP][sS]?://', '')",
    "host": """nullif(regexp_replace(regexp_replace(
                   lower(regexp_extract($bare(@), '^[^/?#]*')), '^www[.]', ''), ':80$', ''), '')""",
    "path": "regexp_extract($bare(@), '^[^/?#]*/?([^#]*)', 1)",
    "page": "($host(@) || '/' || $path(@))",
    "encoded": "replace(replace(@, chr(13), '%0D'), chr(10), '%0A')",
    "declared_type": """(CASE lower(regexp_extract(ltrim(string_split(@, '/')[-1], '.'), '[.]([^.]*)$', 1))
                             WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' WHEN 'png' THEN 'image/png'
                             WHEN 'gif' THEN 'image/gif' WHEN 'css' THEN 'text/css'
                             WHEN 'js' THEN 'application/javascript' WHEN 'pdf' THEN 'application/pdf'
                             WHEN 'txt' THEN 'text/plain' ELSE 'text/html' END)""",
    "is_csv": "(ends_with(@, '.csv') AND NOT contains(@, '/') AND NOT starts_with(@, '.'))",
    "default_port_removed": r"regexp_replace(@, '(http://[^/:?#]+):80([/?#]|$)', '\1\2', 'g')",
    "converted": """(
        SELECT r.*, $stripped(response) AS status,
               CASE WHEN status = '404' THEN 'not_found' WHEN status = '500' THEN 'internal_errors'
                    WHEN content IS NULL THEN 'skipped' ELSE 'successful' END AS outcome,
               coalesce($encoded(url_origin), '') AS target_uri,
               coalesce(strftime($moment(capture_time), '%Y-%m-%dT%H:%M:%SZ'), '2025-06-01T00:00:00Z') AS warc_date,
               CASE status WHEN '404' THEN '404 Not Found' WHEN '500' THEN '500 Internal Server Error'
                    ELSE '200 OK' END AS status_line,
               CASE WHEN outcome = 'successful' THEN $declared_type(file_path) ELSE 'text/html' END AS content_type,
               CASE WHEN outcome = 'successful' THEN content ELSE ''::BLOB END AS body,
               octet_length(body) AS body_bytes, sha256(body) AS body_sha256
        FROM @ r LEFT JOIN payloads USING (file_path))""",
    "counts": """count(*) FILTER (@ = 'successful') AS successful, count(*) FILTER (@ = 'not_found') AS not_found,
                 count(*) FILTER (@ = 'internal_errors') AS internal_errors,
                 count(*) FILTER (@ = 'skipped') AS skipped, count(@) AS total""",
}
_MACRO_PATTERN = re.compile(r"\$(\w+)\(([^()]*)\)")


def _expand_macros(file: Traversable) -> str:
    sql = file.read_text()
    while _MACRO_PATTERN.search(sql):
        sql = _MACRO_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), sql
        )
    return sql


def load_statement(name: str) -> str:
    """Load the reference SQL for the query `name`, prepending the shared CTEs it depends on."""
    ctes = {
        file.name.removesuffix(".sql"): _expand_macros(file)
        for file in (_SQL_DIR / "terms").iterdir()
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for table_name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if table_name in ctes and table_name not in required_ctes:
                collect_dependencies(ctes[table_name])
                required_ctes[table_name] = ctes[table_name]

    sql = _expand_macros(_SQL_DIR / f"{name}.sql")
    collect_dependencies(sql)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{cte_sql})"
        for cte_name, cte_sql in required_ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})" if required_ctes else sql


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
