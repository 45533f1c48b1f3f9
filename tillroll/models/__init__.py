"""Readers that call an OCR engine or a language model from Spark tasks, and their backends."""
