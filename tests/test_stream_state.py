"""Request streams judge each micro-batch with joins. None keeps a state store, whose keys are walked through one by one."""

import json
import os
import tempfile

import pytest

from storelytics.streaming import jobs

JOBS = [
    jobs.account_requests_stream,
    jobs.live_delivery_queue,
    jobs.order_state_from_checkpoint,
    jobs.live_product_statistics,
    jobs.order_lifecycle_stream,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_key_is_walked_through_alone(spark, sf001, scratch, job):
    out = tempfile.mkdtemp(dir=scratch)
    assert not job(spark, sf001, out=out).isEmpty()
    assert os.path.exists(f"{out}/checkpoint/commits")
    assert not os.path.exists(f"{out}/checkpoint/state")


def test_raw_requests_keep_no_state_store(spark, sf001, scratch):
    source, out = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    request = {"request_id": 1, "ts": "2026-01-01T00:00:00.000000", "kind": "pay", "body": '{"id": null}'}  # made up
    with open(f"{source}/requests.json", "w") as file:
        file.write(json.dumps(request))
    verdict = jobs.raw_lifecycle_stream(spark, sf001, source, out).first()
    assert (verdict.id_state, verdict.error) == ("null", "Missing order id.")
    assert not os.path.exists(f"{out}/checkpoint/state")
