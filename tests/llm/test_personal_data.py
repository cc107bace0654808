"""Personal data in odd texts."""

from ontime.llm.personal_data import plain_spans


def test_addresses_with_very_many_zeros():
    # A made-up address.
    text = "0" * 5000 + "1.0.000.255"
    assert plain_spans(text) == [("ip", 0, len(text))]
    assert plain_spans("1.2.3.256 and 1.2.3." + "9" * 5000) == []
