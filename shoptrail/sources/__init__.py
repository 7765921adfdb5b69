"""Event sources and parsers that convert raw lines to typed rows."""
