import subprocess
import sys

from ferry.__main__ import build_parser


def test_wordcount_job_prints_every_count(tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x:y\r\nx:\n" + b"".join(b"t%d\n" % i for i in range(1_500)))
    (tmp_path / "_skipped").write_bytes(b"z:z\n")
    job = subprocess.run([sys.executable, "-m", "ferry", "--master", "local[2]", "wordcount", "--folder", str(tmp_path)],
                         capture_output=True, text=True, timeout=300)
    printed = (job.stdout + job.stderr).splitlines()  # rows are printed by the tasks that hold them
    counts = dict(line.split("\t") for line in printed if line.count("\t") == 1 and line.rsplit("\t")[1].isdigit())
    assert counts == {"x": "2", "y": "1", "": "1", **{f"t{i}": "1" for i in range(1_500)}}


def test_stream_jobs_take_paths_as_arguments():
    args = build_parser().parse_args(["avro-replay", "--source", "s", "--out", "o", "--checkpoint", "c",
                                      "--group-offsets", "g", "--offsets", "0:348,2:10", "--bounded"])
    assert (args.source, args.group, args.offsets, args.bounded) == ("s", "avro-replay", "0:348,2:10", True)
