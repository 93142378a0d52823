"""Commands that wait for their files, over made-up messages and archives."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta

from lading.plans.late_files import import_when_landed
from lading.sinks.runs import RunTables
from lading.sources.replay import file_stream, write_replay
from lading.sources.tables import UPLOAD_EVENTS


def _archive(*lines: str) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("a.csv", "\n".join(["header", *lines]))
    return bytearray(out.getvalue())


def _at(hours: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def test_commands_wait_for_their_files(spark, scratch_dir):
    line = lambda i, name: f"{i},{name},1-2-24 3:4:5,x"
    landed = spark.createDataFrame([
        ("/data/import/first", _archive(line(1, "first"), line(2, "first")), _at(0)),
        ("/data/import/late", _archive(line(1, "late"), line(3, "late")), _at(29)),
        ("/data/import/too late", _archive(line(4, "never")), _at(30.5)),
        ("/data/import/unnamed", _archive(line(5, "never")), _at(31)),
    ], "path string, content binary, landed_at timestamp")

    def messages(start, *sent):
        rows = [(0, start + n, "k", v if v is None or v[0] == "{" else f'{{"timestamp":1,"filename":"{v}"}}', _at(hours))
                for n, (hours, v) in enumerate(sent)]
        return spark.createDataFrame(rows, UPLOAD_EVENTS)

    def run(sent, files, start_ms):
        write_replay(sent, f"{scratch_dir}/sent", ["msg_ts"], None, 2, start_ms)
        write_replay(files.select("path", "landed_at"), f"{scratch_dir}/landings", ["landed_at"], None, 2, start_ms)
        rows = import_when_landed(spark, file_stream(spark, f"{scratch_dir}/sent", sent.schema),
                                  file_stream(spark, f"{scratch_dir}/landings", files.select("path", "landed_at").schema),
                                  landed, None, f"{scratch_dir}/job")
        settled = spark.read.parquet(f"{scratch_dir}/job/messages").where("error is not null")
        return (sorted((r.ACT_ID, r.USER_NAME) for r in rows.collect()),
                sorted((r.msg_offset, r.error) for r in settled.collect()))

    first = messages(0, (5, "late"), (6, "too late"), (6.5, "sub/first"), (7, None), (8, "gone"), (9, "first"), (9, "first"))
    assert run(first, landed.where("path like '%first'"), 1_700_000_000_000) == ([(1, "first"), (2, "first")], [(3, "not_json")])
    # The waits of offsets 1, 2 and 4 are over only when both streams are past them.
    found = run(messages(7, (31.5, '{"timestamp":0,"filename":"first"}')), landed.where("path not like '%first'"), 1_700_000_100_000)
    assert found == ([(3, "late")], [(1, "missing_file"), (2, "missing_file"), (3, "not_json"), (7, "bad_timestamp")])
    assert RunTables(spark, f"{scratch_dir}/job").read("report").count() == 2
