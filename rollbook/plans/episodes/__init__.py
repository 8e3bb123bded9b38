"""Delinquency episode analysis over every loan's full history, including out-of-scope loans."""
