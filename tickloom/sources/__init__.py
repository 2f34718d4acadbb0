"""Table readers and writers, and parsers that convert raw downloads into typed rows."""
