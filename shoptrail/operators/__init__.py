"""Generic, domain-independent DataFrame operators. All are designed to handle data skew from hot keys."""
