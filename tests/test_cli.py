import os

from txnsentry.__main__ import main
from txnsentry.functions.messages import parse_messages


def test_train_backfill_and_report(spark, data_root, workdir, capsys):
    small = os.path.join(data_root, "sf0.001")
    main(["train", "--history", f"{small}/txn_history.parquet", "--models", f"{workdir}/models", "--trees", "20"])
    assert "saved model 1" in capsys.readouterr().out
    main(["backfill", "--tables", f"{workdir}/tables", "--models", f"{workdir}/models",
          "--topic", f"{small}/txn_topic.parquet"])
    stored = spark.read.parquet(f"{workdir}/tables/transactions")
    outcomes = spark.read.parquet(f"{workdir}/tables/outcomes")
    assert stored.count() == outcomes.where("status = 'stored'").count() > 0
    assert len([f for f in os.listdir(f"{workdir}/tables/transactions/batch=backfill__") if f.endswith(".parquet")]) <= 8
    main(["report", "count_transactions", "--input", small])
    assert "n" in capsys.readouterr().out


def test_publish_synthetic_rows(spark, workdir):
    main(["publish", "--topic", f"{workdir}/topic", "--rows", "250"])
    main(["publish", "--topic", f"{workdir}/topic", "--rows", "50", "--seed", "7"])
    topic = spark.read.parquet(f"{workdir}/topic")
    assert topic.count() == topic.select("partition", "offset").distinct().count() == 300
    assert parse_messages(topic).where("transaction_id IS NOT NULL AND amount > 0 AND NOT corrupt").select("transaction_id").distinct().count() == 300
