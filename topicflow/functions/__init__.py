"""Column functions: message codecs, text decoding, routing and report formatting."""
