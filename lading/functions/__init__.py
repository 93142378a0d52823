"""Column expressions: record parsing, time handling and command codecs."""
