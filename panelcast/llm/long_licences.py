"""Precomputed canonical digests of long licences, whose full texts are not bundled.

The digests are generated from the published texts with ``licences.build_catalogue``. They must be
regenerated whenever the normalisation rules change.
"""

# (SPDX identifier, digest) pairs. A licence with an appendix has three digests: the full text, the
# text up to and including the "END OF TERMS AND CONDITIONS" line, and the text before that line.
LONG_LICENCE_DIGESTS = (
    ("Apache-2.0", "f1539681e8008dc994e65718e7fe3ec744e61d4e45bc1e2478ad01302e383d78"),
    ("Apache-2.0", "be74762cca614717746ad1d0797e54b0e5e3f745e0b4c20aebebd8344249bfea"),
    ("Apache-2.0", "777dc49cc7acd0cca5b3baa60bd7ae9581e152ad9e6b80babec14efe9a774787"),
    (
        "Artistic-1.0-Perl",
        "4834e699353522cfb463bd8b374752ecf02156bb3f5dfb53d0edb502a112a651",
    ),
    ("CC0-1.0", "95a783399755d99fdbe5f364c1d2948c6905f7cb58965987280e737e18aa0d9b"),
    (
        "GFDL-1.2-only",
        "0da1ff2fe60c4dbe1c78da8ac7528de2968863717ef021b7536ce07582f19775",
    ),
    (
        "GFDL-1.3-only",
        "72375cb738600ac6c69d1de764156bec954ac9c9aa9a7462070b11470fb122b1",
    ),
    (
        "GPL-1.0-only",
        "afe585c7d6fcf53a6f4cabe214ded309b723b2812303be8f7f16ae6107355a84",
    ),
    (
        "GPL-1.0-only",
        "df06396155fca13031cbc6a58cd80972b267830483fbe042c334c0a9dfe3d993",
    ),
    (
        "GPL-1.0-only",
        "b7e15677a5699b87b2158b0db59e0a5f795191952522ac5323c2e4d13e8fa628",
    ),
    (
        "GPL-2.0-only",
        "3353129acb48823833aed6631db135bef970574d189cb30d2c08ed99fbdec282",
    ),
    (
        "GPL-2.0-only",
        "f11a90d279934353c2ec3e81f2d260542682c92580d114712899b9b565c50754",
    ),
    (
        "GPL-2.0-only",
        "289b37f62aa108359caaf3e5976103a90ad30ae539d912fd4dc8ae45c93f1a71",
    ),
    (
        "GPL-3.0-only",
        "ad13d51cafee75147417933935b7beef5665dbfc340b76be60c90125c580e16f",
    ),
    (
        "GPL-3.0-only",
        "1ee6b9221cc9d8853a6b00e1f31d56a1fe859965f0e57ac183957d90fae661f7",
    ),
    (
        "GPL-3.0-only",
        "0b71b2824037d1e09e76fc7fb0bc444683b0a2e07f966980897805977f9c80fa",
    ),
    (
        "LGPL-2.0-only",
        "44b6bca47b6cabcf0dfffd87e3336bb3e243c2b31fae16dd01c76e8ee66b43b2",
    ),
    (
        "LGPL-2.0-only",
        "48871e864c87d18f1a4e009f374f35edba6d5e8937359509f9f6cae8cbe741c0",
    ),
    (
        "LGPL-2.0-only",
        "b111a3709d0f6033f05bd7cfc68c9572b6aff42559e5f40dfe900ba49541944c",
    ),
    (
        "LGPL-2.1-only",
        "502766a77fb4c66a357e561581eb3cca29ac3c3c99751d660d948f9d88a9baee",
    ),
    (
        "LGPL-2.1-only",
        "1c69b799b4db7da6bfbbdbce119525f209ea0db67c79d59404fe938e6eb468c1",
    ),
    (
        "LGPL-2.1-only",
        "464955671535ab3a21cf03da053a01c59d1756136c554191262a3a091093e69e",
    ),
    (
        "LGPL-3.0-only",
        "b8b008b2c618624815be51895bbca0c40ae0529d66951b18db868e0eaba1d42d",
    ),
    ("MPL-1.1", "fe08a80d1037a0bdf36353d5fcbcd00ed2a2233e57cf7424dc04b7057f3e4f9f"),
    ("MPL-2.0", "b89ecc3b2fbaffaaff236ea933d705a72837d1fe94c59c6d448626af1156f37d"),
)
