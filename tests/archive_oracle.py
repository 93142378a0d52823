"""A plain-Python reading of landed zip archives, to check the Spark archive jobs.

Everything here runs on one machine over small test tables: each archive is
opened with ``zipfile``, its data entry chosen, its bytes split on LF and
decoded with replacement. The framed lines are then parsed by the feed
parse SQL on DuckDB, so the archive import is checked end to end.
"""

from __future__ import annotations

import hashlib
import io
import zipfile

import duckdb
import pandas as pd

from lading.plans import sql


def landed(data_dir: str) -> pd.DataFrame:
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/landed_files.parquet')").df()


def _is_data_entry(name: str) -> bool:
    return "/" not in name and ".csv" in name.lower()


def open_archive(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(bytes(content)))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


def scan(files: pd.DataFrame) -> list[tuple]:
    """``(path, entry, entry_bytes, error)`` per archive."""
    out = []
    for path, content in zip(files["path"], files["content"]):
        zf = open_archive(content)
        if zf is None:
            out.append((path, None, None, "bad_archive"))
            continue
        chosen = next((i for i in zf.infolist() if _is_data_entry(i.filename)), None)
        if chosen is None:
            out.append((path, None, None, "no_csv_entry"))
        else:
            out.append((path, chosen.filename, chosen.file_size, None))
    return out


def entries(files: pd.DataFrame) -> list[tuple]:
    """``(path, entry_no, entry, entry_bytes, chosen)`` per entry of every readable archive."""
    out = []
    for path, content in zip(files["path"], files["content"]):
        zf = open_archive(content)
        if zf is None:
            continue
        infos = zf.infolist()
        pick = next((k for k, i in enumerate(infos) if _is_data_entry(i.filename)), None)
        out += [(path, k + 1, i.filename, i.file_size, k == pick) for k, i in enumerate(infos)]
    return out


def frame(files: pd.DataFrame, limit: int = 256) -> list[tuple]:
    """``(path, entry, line_no, line, error, bad_utf8)`` per line of every data entry."""
    out = []
    for path, content in zip(files["path"], files["content"]):
        zf = open_archive(content)
        if zf is None:
            continue
        chosen = next((i for i in zf.infolist() if _is_data_entry(i.filename)), None)
        if chosen is None:
            continue
        data = zf.read(chosen)
        pieces = data.split(b"\n")
        if pieces and pieces[-1] == b"":
            pieces.pop()
        for n, raw in enumerate(pieces, start=1):
            try:
                raw.decode("utf-8")
                bad = False
            except UnicodeDecodeError:
                bad = True
            out.append((path, chosen.filename, n, raw.decode("utf-8", errors="replace"),
                        "line_too_long" if len(raw) > limit else None, bad))
    return out


def digests(files: pd.DataFrame) -> list[tuple]:
    """``(path, digest, copies, first_path)`` for content shared by several files."""
    rows = [(p, hashlib.md5(bytes(c)).hexdigest(), m) for p, c, m in
            zip(files["path"], files["content"], files["modified_at"])]
    groups: dict[str, list] = {}
    for p, d, m in rows:
        groups.setdefault(d, []).append((m, p))
    return [(p, d, len(groups[d]), min(groups[d])[1]) for p, d, m in rows if len(groups[d]) > 1]


def import_sql(lines_view: str = "archive_lines") -> str:
    """Every line after line 1, parsed; the framing error (raw bytes over the limit) comes first."""
    data = f"SELECT path AS file_name, line_no, line, NULL AS landed_at FROM {lines_view} WHERE line_no > 1"
    parsed = (sql._DIR / "parsed_feed_lines.sql").read_text().replace("{data_lines}", data)
    return f"""
        SELECT p.id::BIGINT AS ACT_ID, p.name AS USER_NAME, p.time_of_start AS START_TIME,
               p.file_name AS path, p.line_no, coalesce(l.error, p.error) AS error, p.line
        FROM ({parsed}) p JOIN {lines_view} l ON l.path = p.file_name AND l.line_no = p.line_no
    """


def connect(data_dir: str, files: pd.DataFrame | None = None) -> duckdb.DuckDBPyConnection:
    """DuckDB with ``archive_lines`` framed from ``files`` and the target's ``activities_current``."""
    files = landed(data_dir) if files is None else files
    con = duckdb.connect()
    lines = pd.DataFrame(frame(files), columns=["path", "entry", "line_no", "line", "error", "bad_utf8"])
    con.register("archive_lines", lines)
    con.execute(f"CREATE VIEW activities_current AS SELECT * FROM "
                f"read_parquet('{data_dir}/activities_current.parquet')")
    con.execute(f"CREATE VIEW parsed_archive_lines AS {import_sql()}")
    return con


IMPORTED = """
    SELECT ACT_ID, USER_NAME, START_TIME FROM parsed_archive_lines WHERE error IS NULL
    QUALIFY row_number() OVER (PARTITION BY ACT_ID ORDER BY path, line_no) = 1
"""

NEW_ROWS = f"""
    SELECT * FROM ({IMPORTED}) WHERE ACT_ID NOT IN (SELECT ACT_ID FROM activities_current)
"""
