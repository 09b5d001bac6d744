"""A stock's first limit hit is emitted once, also when later hits come after the watermark has passed it."""

import pandas as pd

from tidemark.streaming.market import _first_hit


class State:
    """Stands for the engine's group state, and refuses timeouts that the watermark has passed."""

    def __init__(self):
        self.value, self.hasTimedOut, self.watermark, self.timeout = None, False, 0, None

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.value = value

    def setTimeoutTimestamp(self, ms):
        assert ms > self.watermark
        self.timeout = ms


def hits(*milliseconds):
    rows = [("s", 1, None, pd.Timestamp(ms, unit="ms"), 0, ms) for ms in milliseconds]
    return iter([pd.DataFrame(rows, columns=["stock_code", "inc_drop_stop", "percent_now", "ts", "msg_partition", "msg_offset"])])


def test_later_hits_do_not_disturb_the_first():
    state = State()
    assert list(_first_hit(("s",), hits(5000, 4000), state)) == [] and state.timeout == 4001
    state.watermark = 4000
    assert list(_first_hit(("s",), hits(4000, 9000), state)) == [] and state.timeout == 4001
    state.watermark = 8000
    (found,) = _first_hit(("s",), hits(9500), state)
    assert found["msg_offset"].tolist() == [4000]
    assert list(_first_hit(("s",), hits(9600), state)) == []


def test_timeout_emits_the_held_hit():
    state = State()
    assert list(_first_hit(("s",), hits(3000), state)) == []
    state.hasTimedOut, state.watermark = True, 3500
    assert [x["msg_offset"].tolist() for x in _first_hit(("s",), iter(()), state)] == [[3000]]
