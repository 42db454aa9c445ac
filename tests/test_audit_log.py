"""The audit log of change messages against replaying them one by one, on messages made up for the test."""

import json
import random

from ledgerlake.plans import changes as CH


def _log(messages):
    """Replay in order: what each message changes in its key's row."""
    rows, out = {}, []
    for topic, partition, offset, key, value in sorted(messages, key=lambda m: m[:3]):
        if value is None:
            continue
        before, after = rows.get((topic, key), {}), {k: v for k, v in value.items() if not k.startswith("__")}
        if value["__deleted"] == "true" or value["__op"] == "d":
            after = {}
        rows[topic, key] = after
        tell = lambda v: v if v is None or isinstance(v, str) else json.dumps(v)
        for column in before.keys() | after.keys():
            old, new = before.get(column), after.get(column)
            if (type(old), old) != (type(new), new):
                out.append((topic.rsplit(".", 1)[-1], partition, offset, column, json.dumps({"ID": key}), value["__op"], tell(old), tell(new)))
    return out


def test_audit_log_equals_replay(spark, monkeypatch):
    monkeypatch.setattr(CH, "OFFSETS_PER_STEP", 7)  # many steps, also for the key with most messages
    draw = random.Random(6)
    messages = []
    for offset in range(400):
        key = "hot" if offset % 3 else draw.choice("abcdef")
        value = {"NAME": draw.choice(["x", "y", None, "5"]), "N": draw.choice([5, 6, True]), **({"EXTRA": "é"} if draw.random() < 0.3 else {})}
        op = draw.choice("cuuud")
        value |= {"__op": op, "__deleted": "true" if op == "d" else "false", "__source_ts_ms": offset}
        topic = draw.choice(["orcl.APPUSER.CUSTOMERS", "orcl.APPUSER.ACCOUNTS"])
        messages.append((topic, draw.choice([0, 1]) if key == "a" else 0, offset, key, None if draw.random() < 0.05 else value))
        if draw.random() < 0.1:  # delivered again: changes nothing
            messages.append((*messages[-1][:2], offset + 1000, *messages[-1][3:]))
    rows = [(json.dumps({"ID": k}).encode(), v if v is None else json.dumps(v).encode(), t, p, o) for t, p, o, k, v in messages]
    bus = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").repartition(6)
    found = CH.field_changes(CH.applicable_changes(bus, CH.expected_topics(spark))).collect()
    strip = lambda r: (*r[:4], json.dumps(json.loads(r[4])), *r[5:])
    assert sorted(map(str, map(strip, found))) == sorted(map(str, _log(messages)))
