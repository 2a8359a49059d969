"""Tests for building the training table from synthetic results files, some of them malformed."""

from floodgauge import schemas
from floodgauge.jobs.results import write_results_training_table
from floodgauge.sources.results import read_results
from tests.builders import START, at, collect_sorted, table

EPOCH = int(START.timestamp())
NODES = [("a1", "a", "ns1"), ('a,"2"', "a", "ns2"), ("b1", "b", "ns1")]


def to_epoch_millis(offset_seconds):
    return (EPOCH + offset_seconds) * 1000


FILES = {
    "lab å/202503030000-logfile.csv": f"{EPOCH},50,0\nepoch,users\n{EPOCH + 30},70,1,0\r\n",
    "lab å/202503030001-logfile.csv": f"{EPOCH + 30},80,0\n{EPOCH + 30},90,1",
    "lab å/net-1.csv": f"""time,sequence_number,hostname,interface_name,network_in_bytes
{to_epoch_millis(-1)},1,a1,eth1,5
{to_epoch_millis(1)},{2**53},a1,eth1,10
{to_epoch_millis(1)},{2**53 + 1},a1,eth1,
{to_epoch_millis(2)},4,a1,eth0,99
{to_epoch_millis(3)},5,a1,eth1,lots
{to_epoch_millis(4)},6,a1
{to_epoch_millis(31)},7,a1,eth1,30
""",
    "lab å/net-2.csv": f"""network_out_bytes,note,interface_name,hostname,sequence_number,time
8,"two
lines",eth1,"a,""2\""",8,{to_epoch_millis(1)}
9,,eth1,"a,""2\""",9,{to_epoch_millis(40)}
9,,eth1,"a,""2\""",9,{to_epoch_millis(40)}
""",
    "lab å/dns.csv": f"""container_name,hostname,cpu_usage,time,sequence_number
"dns-slot,1",a1,7,{to_epoch_millis(5)},1
""",
    "lab å/notes.txt": "not a result",
    "b/net.csv": f"""hostname,interface_name,time,sequence_number
b1,eth1,{to_epoch_millis(1)},20
stranger,eth1,{to_epoch_millis(1)},21
""",
    "c/202503030000-logfile.csv": f"{EPOCH},1,1",
}


def test_training_table_uses_per_file_headers_and_per_folder_label_logs(
    spark, tmp_path
):
    for name, content in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    nodes_df = table(spark, schemas.CLUSTER_NODES, NODES)
    for bucket_seconds in (60, 30):
        training_df = write_results_training_table(
            str(tmp_path / "in"), nodes_df, str(tmp_path), bucket_seconds
        )
    null_labels = (None, None, None)
    assert collect_sorted(training_df.drop("mean_memory")) == [
        (None, "stranger", at(0), 1, None, None, None, *null_labels),
        ("a", 'a,"2"', at(0), 1, None, 8, None, *null_labels),
        ("a", 'a,"2"', at(30), 1, None, 9, None, "202503030000", 70, 0),
        ("a", "a1", at(-30), 1, 5, None, None, *null_labels),
        ("a", "a1", at(0), 2, 10, None, 7, "202503030000", 50, 0),
        ("a", "a1", at(30), 1, 30, None, None, "202503030001", 90, 1),
        ("b", "b1", at(0), 1, None, None, None, *null_labels),
    ]
    quarantine_df, unmatched_df = (
        spark.read.parquet(str(tmp_path / n)) for n in ("quarantine", "unmatched")
    )
    assert collect_sorted(quarantine_df, "reason", "file") == [
        ("bad_network_in_bytes", f"file:{tmp_path}/in/lab å/net-1.csv"),
        ("not_a_label_line", f"file:{tmp_path}/in/lab å/202503030000-logfile.csv"),
        ("ragged_record", f"file:{tmp_path}/in/lab å/net-1.csv"),
    ]
    assert collect_sorted(unmatched_df, "reason", "hostname", "file") == [
        ("host_not_in_inventory", "stranger", None),
        ("host_without_labels", "b1", None),
        ("labels_without_host", None, f"file:{tmp_path}/in/c/202503030000-logfile.csv"),
    ]


def test_files_are_listed_on_executors_and_folders_numbered_in_order(spark, tmp_path):
    folders = [f"lab{n:02d}" + "/run" * (n % 3) for n in range(40)]
    for folder in (*folders, "lab00/_temporary", "lab00/.old", "other"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "net.csv").write_text(
            "hostname,time,sequence_number\na1,1,1\n"
        )
        (tmp_path / folder / "1-logfile.csv").write_text("1,1,1\n")
        (tmp_path / folder / "empty.csv").touch()
    metrics, labels = read_results(spark, f"{tmp_path}/lab*")
    numbered_folders = collect_sorted(metrics.rows, "folder_no", "folder")
    assert [name for _, name in numbered_folders] == [
        f"file:{tmp_path}/{name}" for name in folders
    ]
    assert collect_sorted(labels.rows, "folder_no", "folder") == numbered_folders
    driver_listed_files = [*metrics.rows.inputFiles(), *labels.rows.inputFiles()]
    assert not [file for file in driver_listed_files if file.endswith(".csv")]
