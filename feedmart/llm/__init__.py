"""Operators that turn raw text into training data: cleaning, de-duplication, mixing, encoding and storage."""
