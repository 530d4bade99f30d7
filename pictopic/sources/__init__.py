"""Readers and writers for posts, images, messages and models."""
