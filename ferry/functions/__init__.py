"""Column functions: text decoding, tokens, JSON, CSV and Avro codecs."""
