"""Token values in response bodies. Every token here is made up for the test."""

import json

import pytest

from crawlkit.functions.payloads import redact_tokens


@pytest.mark.parametrize(
    "body, redacted",
    [
        ('{"status":"ok","token":"SECRET"}', '{"status":"ok","token":"[redacted]"}'),
        ("{'token': 'SECRET'}", "{'token': '[redacted]'}"),
        ('{"data":{"access_token" :\n"SEC.RET-x"}}', '{"data":{"access_token" :\n"[redacted]"}}'),
        ('{"Refresh_Token":"q\\"SECRET\\\\"}', '{"Refresh_Token":"[redacted]"}'),
        ('{"x": "{\\"token\\":\\"SECRET\\"}"}', '{"x": "{\\"token\\":\\"[redacted]\\"}"}'),
        ('{"token": SEC$RET#x, "a": 1}', '{"token": [redacted], "a": 1}'),
        ("{token:SECRET}", "{token:[redacted]}"),
        ('{"token": {"v": "SECRET"}, "a": 1}', '{"token": [redacted], "a": 1}'),
        ('{"token": ["SEC]RET", ["SECRET"]]}', '{"token": [redacted]}'),
        ('{"token": true, "token": null}', '{"token": [redacted], "token": null}'),
        ('{"token":"SECRET, "user":', '{"token":"[redacted]"user":'),
        ('{"a":1,"token": "SECRET', '{"a":1,"token": "[redacted]'),
        ('{"token": {"v": "SECRET', '{"token": [redacted]'),
        ('{"token":"one","b":"token","token":"two"}', '{"token":"[redacted]","b":"token","token":"[redacted]"}'),
        ('{"csrf_token":"keep","has-token":"keep","my token":"keep","tokens":"keep"}', None),
        ("token=keep", None),
        ('{"token":', None),
        ("", None),
    ],
)
def test_only_token_values_go(body, redacted):
    assert redact_tokens(body) == (body if redacted is None else redacted)


def test_tokens_go_at_any_depth_of_json_in_json():
    body = {"token": 'SEC"RET\\', "user": 'a "quoted" name\\'}
    clean = {"token": "[redacted]", "user": body["user"]}
    for _ in range(4):
        assert json.loads(redact_tokens(json.dumps(body))) == clean
        body, clean = {"inner": json.dumps(body)}, {"inner": json.dumps(clean)}


def test_a_long_value_full_of_quotes_takes_little_time():
    assert redact_tokens('{"token":"' + '\\"' * 300_000 + '"}') == '{"token":"[redacted]"}'
