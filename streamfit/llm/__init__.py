"""Operators for preparing language-model training text, on whole tables of documents and pages."""
