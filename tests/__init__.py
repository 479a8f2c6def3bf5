"""Test suite for ledgermill."""
