"""Readers and writers: message folders, MessagePack files, stored tables and progress records."""
