"""The jobs, one function per report or delivery taking (session, tables folder), with their reference SQL."""
