"""Operators for archived payloads: prompts, moderation, sanitization, token counts, sessions and threads."""
