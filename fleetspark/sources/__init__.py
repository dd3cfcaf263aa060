"""Readers: typed snapshot tables, unpacked CSV trees and quarterly ZIP archives."""
